"""Monthly figures kept current by differences: edits are added to and taken from the months they touch.

The state is three small tables:

* `months`: the figures of each month, and how many deals close in it;
* `closes`: for each inactive client, how many of its deals close on each day, which dates its churn;
* `edits`: the edit that each edited deal is at.

A newer edit of a deal takes the deal's old figures out of their month and puts the new ones in.  Churn
moves only for clients whose deals changed, and their `closes` tell where to; other clients and their deals are
not looked at.  Edits that the state already has change nothing, so the same feed can be applied again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.measures import SUM_MONEY, is_lost, is_won
from dealscope.functions.periods import month_start
from dealscope.operators.feed import EDIT_COLUMNS, is_delete, latest_edits

State = dict[str, DataFrame]

COUNTS = ("valued", "won", "lost", "closing", "new_clients", "churned")


def _months(dated: DataFrame, day: str, **figures: Column) -> DataFrame:
    """Figures added up per month; those that aren't given are 0."""
    own = {"won_sum": F.lit(0), **{name: F.lit(0) for name in COUNTS}, **figures}
    return dated.where(F.col(day).isNotNull()).groupBy(month_start(day).alias("month")).agg(
        *(F.coalesce(F.sum(value), F.lit(0)).cast(SUM_MONEY if name == "won_sum" else "long").alias(name) for name, value in own.items()))


def _deal_months(deals: DataFrame, times: Column) -> DataFrame:
    """What deals add to their close months, `times` each (1, or -1 to take them out)."""
    count = lambda condition: F.when(condition, times)
    return _months(deals, "close_date", won_sum=F.when(is_won(), F.col("deal_value") * times), won=count(is_won()), lost=count(is_lost()),
                   valued=count(is_won() & F.col("deal_value").isNotNull()), closing=times)


def _churn(clients: DataFrame, closes: DataFrame, times: int) -> DataFrame:
    """Churn of inactive clients in the month of their last close date, else of their creation."""
    last = closes.groupBy("client_id").agg(F.max("close_date").alias("last"))
    dated = clients.join(last, "client_id", "left").select(F.coalesce("last", "created_at").alias("day"))
    return _months(dated, "day", churned=F.lit(times))


def _added(*months: DataFrame) -> DataFrame:
    every = months[0]
    for more in months[1:]:
        every = every.unionByName(more)
    return every.groupBy("month").agg(F.sum("won_sum").cast(SUM_MONEY).alias("won_sum"), *(F.sum(c).alias(c) for c in COUNTS))


def _inactive(accounts: DataFrame) -> DataFrame:
    return accounts.where(~F.col("is_active")).select("client_id", "created_at")


def initial_state(deals: DataFrame, accounts: DataFrame) -> State:
    """The state of a deals table before any edit."""
    inactive = _inactive(accounts)
    closes = (deals.where("client_id is not null and close_date is not null").groupBy("client_id", "close_date")
              .agg(F.count("*").alias("deals")).join(inactive.select("client_id"), "client_id", "left_semi"))
    months = _added(_deal_months(deals, F.lit(1)), _months(accounts, "created_at", new_clients=F.lit(1)), _churn(inactive, closes, 1))
    edits = deals.limit(0).select("deal_id", F.struct(F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("update_id"),
                                                      F.lit(None).cast("string").alias("op"), *EDIT_COLUMNS).alias("e"))
    return {"months": months, "closes": closes, "edits": edits}


def newer_edits(feed: DataFrame, state: State) -> DataFrame:
    """The last edit of each deal that the state doesn't have yet: deal_id, e, and the edit it was at, `old`."""
    known = state["edits"].select("deal_id", F.col("e").alias("old"))
    when = lambda e: F.struct(F.col(f"{e}.changed_at"), F.col(f"{e}.update_id"))
    return latest_edits(feed).join(known, "deal_id", "left").where(F.col("old").isNull() | (when("e") > when("old")))


def changed_state(state: State, newer: DataFrame, deals: DataFrame, accounts: DataFrame) -> State:
    """The state after `newer` edits of the same deals table; accounts must be those it was made with."""
    image = lambda e: [F.col(f"{e}.{c}").alias(c) for c in EDIT_COLUMNS]
    first = newer.where("old is null").select("deal_id")
    before = (newer.where(F.col("old").isNotNull() & ~is_delete(F.col("old.op"))).select(*image("old"))
              .unionByName(deals.join(first, "deal_id", "left_semi").select(*EDIT_COLUMNS)))
    after = newer.where(~is_delete(F.col("e.op"))).select(*image("e"))
    images = before.withColumn("times", F.lit(-1)).unionByName(after.withColumn("times", F.lit(1)))

    inactive = _inactive(accounts)
    moved = (images.where("client_id is not null and close_date is not null").groupBy("client_id", "close_date")
             .agg(F.sum("times").alias("deals")).where("deals != 0").join(inactive.select("client_id"), "client_id", "left_semi"))
    touched = moved.select("client_id").distinct()
    old = state["closes"].join(touched, "client_id", "left_semi")
    new = old.unionByName(moved).groupBy("client_id", "close_date").agg(F.sum("deals").alias("deals")).where("deals > 0")
    clients = inactive.join(touched, "client_id", "left_semi")

    months = _added(state["months"], _deal_months(images, F.col("times")), _churn(clients, old, -1), _churn(clients, new, 1))
    return {"months": months, "closes": state["closes"].join(touched, "client_id", "left_anti").unionByName(new),
            "edits": state["edits"].join(newer.select("deal_id"), "deal_id", "left_anti").unionByName(newer.select("deal_id", "e"))}


def months_in_use(state: State) -> DataFrame:
    """Months with a closing deal or a new client; the table runs from the first to the last of them."""
    return state["months"].where("closing > 0 or new_clients > 0")
