"""Learned scores and forecasts: win propensity of open deals, churn risk of
active accounts, and per-segment monthly revenue forecasts.

Models are fitted with Spark ML on features built from DataFrame aggregates
(smoothed target rates per program, rep, industry and region), so training
and scoring scale with the cluster and no data passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.measures import SUM_MONEY, is_lost, is_won, trim_ws
from dealscope.functions.joins import hot_keys, skew_join
from dealscope.functions.ranking import rank_keys
from dealscope.model import SalesModel
from dealscope.sources.store import checkpoint_root

PRIOR_WEIGHT = 20.0  # pseudo-count pulling sparse groups towards the overall rate


def _rate_encoding(train: DataFrame, key: str, base: DataFrame, name: str) -> DataFrame:
    """Smoothed label rate per key value, learned from training rows only."""
    counts = train.groupBy(key).agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(base)).select(
        key, ((F.col("_pos") + F.col("_base") * PRIOR_WEIGHT) / (F.col("_n") + PRIOR_WEIGHT)).alias(name))


def _encode(df: DataFrame, train: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    base_rate = train.agg(F.avg("label").alias("_base"))
    out = df.crossJoin(F.broadcast(base_rate))
    names = []
    for k in keys:
        enc = _rate_encoding(train, k, base_rate, f"{k}_rate")
        out = skew_join(out, enc, k, "left", hot=hot_keys(df, k)).withColumn(
            f"{k}_rate", F.coalesce(F.col(f"{k}_rate"), F.col("_base")))
        names.append(f"{k}_rate")
    return out, names


def _logit(c: "F.Column") -> "F.Column":
    p = F.least(F.greatest(c, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (F.lit(1.0) - p))


def deal_features(m: SalesModel) -> DataFrame:
    """Deals with label (won 1, lost 0, open null) and raw features; never stage or close date."""
    acc = m.accounts.select("client_id", F.lower(trim_ws("industry")).alias("industry"),
                            F.lower(trim_ws("region")).alias("region"))
    d = skew_join(m.deals, acc, "client_id", "left")
    label = F.when(is_won(), 1.0).when(is_lost(), 0.0)
    return d.select(
        "deal_id", label.alias("label"),
        F.coalesce(F.col("program_id").cast("string"), F.lit("none")).alias("program"),
        F.coalesce(F.col("rep_id").cast("string"), F.lit("none")).alias("rep"),
        F.coalesce("industry", F.lit("none")).alias("industry"),
        F.coalesce("region", F.lit("none")).alias("region"),
        F.log1p(F.greatest(F.coalesce(F.col("deal_value").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_value"),
        F.col("deal_value").isNull().cast("double").alias("value_missing"),
        F.coalesce(F.year("created_at") - 2020, F.lit(0)).cast("double").alias("created_year"),
        F.col("created_at").isNull().cast("double").alias("created_missing"))


def win_propensity(m: SalesModel, held_out_modulus: int = 5):
    """Fit on non-held-out closed deals; score open and held-out closed deals.

    Returns (scores, model): scores has deal_id, win_probability, held_out.
    Closed deals whose id is divisible by `held_out_modulus` are held out
    for evaluation and never used in training.  The feature and encoded
    frames are reliably checkpointed (to the session's checkpoint folder), so
    training iterations and scoring reuse them instead of recomputing joins.
    """
    checkpoint_root(m.deals.sparkSession)
    f = deal_features(m).checkpoint()
    closed = f.where(F.col("label").isNotNull())
    held = (F.col("deal_id") % held_out_modulus) == 0
    train = closed.where(~held)
    keys = ["program", "rep", "industry", "region"]
    enc, names = _encode(f, train, keys)
    logits = [_logit(F.col(n)).alias(f"{n}_logit") for n in names]
    enc = enc.select("*", *logits).checkpoint()
    features = [f"{n}_logit" for n in names] + ["log_value", "value_missing", "created_year",
                                                "created_missing"]
    va = VectorAssembler(inputCols=features, outputCol="features")
    data = va.transform(enc)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    model = lr.fit(data.where(F.col("label").isNotNull() & ~held))
    targets = data.where(F.col("label").isNull() | held)
    scored = model.transform(targets).select(
        "deal_id",
        vector_to_array("probability")[1].alias("win_probability"),
        (F.col("label").isNotNull() & held).alias("held_out"))
    return scored, model


def roc_auc(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Area under the ROC curve of win_probability against labels (deal_id, label), exactly.

    Mann-Whitney form: mid-ranks of the scores (ties share the mean rank),
    summed over positives.  Ranks come from the bucketed global rank, so no
    task ever sorts all scores.
    """
    j = scores.join(labels, "deal_id").select("win_probability", F.col("label").cast("double"))
    per_score = j.groupBy("win_probability").agg(
        F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
    ranked = rank_keys(per_score, "win_probability", out="first_rank")
    mid = F.col("first_rank") + (F.col("n") - 1) / 2.0
    return ranked.agg(F.sum(F.col("pos") * mid).alias("rank_sum"), F.sum("pos").alias("n_pos"),
                      F.sum("n").alias("n_all")).select(
        ((F.col("rank_sum") - F.col("n_pos") * (F.col("n_pos") + 1) / 2.0)
         / (F.col("n_pos") * (F.col("n_all") - F.col("n_pos")))).alias("auc"))


def account_activity(m: SalesModel) -> DataFrame:
    """Per account: deal counts by outcome, won revenue and recency of activity.

    Credits can make a client's won revenue negative; `log_revenue` then is minus the logarithm of its size.
    """
    revenue = F.coalesce(F.col("won_revenue").cast("double"), F.lit(0.0))
    ref = m.deals.agg(F.max("close_date").alias("_ref"))
    won, lost = is_won(), is_lost()
    per = (m.deals.where(F.col("client_id").isNotNull()).groupBy("client_id")
           .agg(F.count(F.lit(1)).alias("deals"), F.count_if(won).alias("won"),
                F.count_if(lost).alias("lost"),
                F.sum(F.when(won, F.col("deal_value"))).alias("won_revenue"),
                F.max("close_date").alias("last_close"), F.max("created_at").alias("last_created")))
    a = m.accounts.select("client_id", "is_active", "created_at").join(per, "client_id", "left")
    a = a.crossJoin(F.broadcast(ref))
    return a.select(
        "client_id", "is_active",
        F.log1p(F.coalesce("deals", F.lit(0)).cast("double")).alias("log_deals"),
        (F.coalesce("won", F.lit(0)) / F.greatest(F.coalesce("deals", F.lit(0)), F.lit(1)))
        .cast("double").alias("won_share"),
        (F.coalesce("lost", F.lit(0)) / F.greatest(F.coalesce("deals", F.lit(0)), F.lit(1)))
        .cast("double").alias("lost_share"),
        (F.signum(revenue) * F.log1p(F.abs(revenue))).alias("log_revenue"),
        F.coalesce(F.datediff("_ref", F.greatest("last_close", "last_created")) / 365.0, F.lit(10.0))
        .cast("double").alias("years_idle"),
        F.coalesce(F.datediff("_ref", "created_at") / 365.0, F.lit(0.0)).cast("double").alias("age_years"),
        F.col("deals").isNull().cast("double").alias("no_deals"))


CHURN_FEATURES = ["log_deals", "won_share", "lost_share", "log_revenue", "years_idle", "age_years", "no_deals"]


def churn_model(m: SalesModel, reviews: DataFrame | None = None):
    """Logistic regression of inactivity on account activity, fitted on accounts whose status is known.

    The status comes from `reviews` (client_id, is_active) if given, else from the accounts themselves.
    Returns (model, data): data is `account_activity` with label and features.
    """
    a = account_activity(m)
    status = a.select("client_id", "is_active") if reviews is None else reviews
    status = status.groupBy("client_id").agg((~F.bool_or("is_active")).cast("double").alias("label"))
    a = a.join(status, "client_id", "left")
    data = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features").transform(a)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01).fit(data.where(F.col("label").isNotNull()))
    return model, data


def account_churn_risk(m: SalesModel, reviews: DataFrame | None = None) -> DataFrame:
    """Churn risk of each active account, learned from accounts already marked inactive.

    Pass the account reviews where there are any: they follow a client's deals more closely than the
    flag that is set when an account is entered.

    Output: client_id, churn_risk (probability of becoming inactive) and
    risk_rank (1 = riskiest; ties share a rank).
    """
    model, data = churn_model(m, reviews)
    scored = model.transform(data.where(F.col("is_active") == F.lit(True))).select(
        "client_id", vector_to_array("probability")[1].alias("churn_risk"))
    return rank_keys(scored, "churn_risk", descending=True, out="risk_rank")


def monthly_revenue_forecast(m: SalesModel, as_of: dt.date = dt.date(2025, 10, 31),
                             history_months: int | None = None, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of monthly won revenue per program name and per account region.

    Every segment that ever had a win gets a forecast.  Its months from the first win of any segment up
    to as_of's month (gaps as zero), or the last `history_months` of them if given, are fitted by least
    squares, in closed form from grouped sums; the next `horizon` months are projected and floored at zero.
    Output: segment_type, segment, month, forecast_revenue, fitted_months.
    """
    last = dt.date(as_of.year, as_of.month, 1)
    won = m.deals.where(is_won() & (F.col("close_date") < F.add_months(F.lit(last), 1)))
    # Months are counted back from as_of's month, which is 0.
    t = (F.year("close_date") * 12 + F.month("close_date") - (last.year * 12 + last.month)).alias("t")
    by_prog = (won.where(F.col("program_id").isNotNull())
               .groupBy("program_id", t).agg(F.sum("deal_value").alias("rev"))
               .join(m.programs.select("program_id", F.col("program_name").alias("segment")), "program_id")
               .groupBy("segment", "t").agg(F.sum("rev").alias("rev"))
               .withColumn("segment_type", F.lit("program")))
    by_region = (won.where(F.col("client_id").isNotNull())
                 .groupBy("client_id", t).agg(F.sum("deal_value").alias("rev"))
                 .join(m.accounts.select("client_id", F.col("region").alias("segment")), "client_id")
                 .groupBy("segment", "t").agg(F.sum("rev").alias("rev"))
                 .withColumn("segment_type", F.lit("region")))
    series = by_prog.unionByName(by_region).withColumn("y", F.col("rev").cast("double"))
    n = F.lit(history_months) if history_months else F.col("all_months")
    y = F.when(F.col("t") > -n, F.col("y")).otherwise(0.0)
    months = won.agg(F.coalesce(1 - F.min(t), F.lit(1)).alias("all_months"))  # one row
    mean_t, var_t = (1 - n) / 2, n * (n * n - 1) / 12
    # Gap months contribute y = 0, so sums over observed months are complete.
    fit = series.crossJoin(F.broadcast(months)).groupBy("segment_type", "segment", n.alias("n")).agg(
        F.sum(y).alias("sy"), F.sum(y * (F.col("t") - mean_t)).alias("sty"), F.first(var_t).alias("var_t"))
    fit = fit.select("segment_type", "segment", "n", (F.col("sy") / F.col("n")).alias("mean_y"),
                     F.when(F.col("var_t") > 0, F.col("sty") / F.col("var_t")).otherwise(0.0).alias("slope"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    out = fit.select("segment_type", "segment", "n", "mean_y", "slope", steps)
    value = F.greatest(F.col("mean_y") + F.col("slope") * (F.col("k") - (1 - F.col("n")) / 2), F.lit(0.0))
    return out.select("segment_type", "segment",
                      F.add_months(F.lit(last), F.col("k")).alias("month"),
                      F.round(value, 2).cast(SUM_MONEY).alias("forecast_revenue"),
                      F.col("n").cast("int").alias("fitted_months"))

