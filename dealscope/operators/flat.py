"""Flat deal records (names in place of keys): export to CSV, import of the weekly
CSV exports into the star schema, and accounts for client names not yet known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.measures import canonical_stage, collapse_ws, trim_ws
from dealscope.functions.joins import hot_keys, skew_join
from dealscope.functions.ranking import rank_keys
from dealscope.model import DEALS, SalesModel
from dealscope.operators.quality import clean_amount, flag_flat_rows, parse_flex_date, program_key

FLAT_COLUMNS = ("deal_id", "client_name", "industry", "region", "state", "program",
                "deal_value", "stage", "close_date", "rep")


def flatten_deals(m: SalesModel) -> DataFrame:
    """Deals with account, program and rep names in place of keys (inner joins)."""
    d = m.deals.where(F.col("client_id").isNotNull() & F.col("program_id").isNotNull()
                      & F.col("rep_id").isNotNull())
    j = d.join(m.programs.select("program_id", F.col("program_name").alias("program")), "program_id")
    # Plain joins read the deals once; adaptive execution splits the partitions of very large clients and reps.
    j = j.join(m.reps.select("rep_id", F.col("full_name").alias("rep")), "rep_id")
    j = j.join(m.accounts.select("client_id", "client_name", "industry", "region", "state"), "client_id")
    return j.select(*FLAT_COLUMNS)


def name_match_key(c) -> "F.Column":
    """Client names compare trimmed with inner white space collapsed; case and accents matter."""
    return collapse_ws(c)


def _empty_as_null(c):
    return F.when(c != "", c)


def append_new_accounts(accounts: DataFrame, flat: DataFrame) -> DataFrame:
    """Existing accounts plus one new account per client name no account has.

    New ids continue after the largest existing id, consecutively in
    code-point order of the cleaned names; industry and state come from the
    name's first export row (smallest file, then line), empty text as null.
    Running it again on its own output adds nothing.
    """
    rows = flat.where(F.col("client_name").isNotNull()).select(
        name_match_key("client_name").alias("name"), "source_file", "line_no", "industry", "state")
    rows = rows.where(F.col("name") != "")
    first = rows.groupBy("name").agg(
        F.min(F.struct("source_file", "line_no", "industry", "state")).alias("f"))
    known = accounts.select(name_match_key("client_name").alias("name"))
    new = first.join(known, "name", "left_anti")
    ranked = rank_keys(new, "name", out="_pos")
    top = accounts.agg(F.coalesce(F.max("client_id"), F.lit(0)).alias("_max"))
    added = ranked.crossJoin(F.broadcast(top)).select(
        (F.col("_max") + F.col("_pos")).cast("long").alias("client_id"),
        F.col("name").alias("client_name"),
        _empty_as_null(F.col("f.industry")).alias("industry"),
        F.lit(None).cast("string").alias("region"),
        _empty_as_null(F.col("f.state")).alias("state"),
        F.lit("USA").alias("country"),
        F.lit(None).cast("date").alias("created_at"),
        F.lit(True).alias("is_active"))
    return accounts.select(*added.columns).unionByName(added)


def import_flat_rows(flat: DataFrame, accounts: DataFrame, programs: DataFrame,
                     reps: DataFrame) -> DataFrame:
    """Valid export rows as typed deals, one per deal_id, plus provenance columns.

    `accounts` must already include the accounts `append_new_accounts` adds.
    Per deal id the row from the latest file (then line) wins.  An amount too
    large for the deals table becomes null.  Output: the
    deals columns followed by source_file and line_no.
    """
    flagged = flag_flat_rows(flat, programs)
    ok = flagged.where(F.col("reason").isNull())
    latest = (ok.groupBy("deal_id")
              .agg(F.max(F.struct("source_file", "line_no", "client_name", "program", "deal_value",
                                  "stage", "close_date", "rep")).alias("r"))
              .select("deal_id", "r.*"))
    prog_ids = (programs.groupBy(program_key("program_name").alias("_pkey"))
                .agg(F.min("program_id").alias("program_id")))
    rep_ids = reps.where(F.col("full_name").isNotNull()).groupBy(
        F.col("full_name").alias("_rkey")).agg(F.min("rep_id").alias("rep_id"))
    client_ids = accounts.groupBy(name_match_key("client_name").alias("_ckey")).agg(
        F.min("client_id").alias("client_id"))
    keyed = latest.select("*", program_key("program").alias("_pkey"), trim_ws("rep").alias("_rkey"),
                          name_match_key("client_name").alias("_ckey"))
    # Hot names are counted on the raw export rows: one cheap pass that does not
    # recompute the validation and latest-row steps.
    raw = flat.select(program_key("program").alias("_pkey"), trim_ws("rep").alias("_rkey"),
                      name_match_key("client_name").alias("_ckey"))
    j = skew_join(keyed, prog_ids, "_pkey", "left", hot=hot_keys(raw, "_pkey"))
    j = skew_join(j, rep_ids, "_rkey", "left", hot=hot_keys(raw, "_rkey"))
    j = skew_join(j, client_ids, "_ckey", "left", hot=hot_keys(raw, "_ckey"))
    stage = trim_ws("stage")
    return j.select(
        "deal_id", "client_id", "program_id", "rep_id",
        clean_amount("deal_value").try_cast("decimal(12,2)").alias("deal_value"),
        F.when(stage != "", canonical_stage("stage")).alias("stage"),
        parse_flex_date("close_date").alias("close_date"),
        F.lit(None).cast("date").alias("created_at"),
        F.lit(None).cast("string").alias("notes"),
        "source_file", "line_no")


def upsert_imported(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge imported deals by deal_id: the row from the latest (file, line) wins."""
    both = incoming if existing is None else existing.unionByName(incoming)
    cols = [f.name for f in DEALS.fields] + ["source_file", "line_no"]
    return (both.groupBy("deal_id")
            .agg(F.max(F.struct("source_file", "line_no", *[c for c in cols if c not in
                                                              ("deal_id", "source_file", "line_no")]))
                 .alias("r"))
            .select("deal_id", "r.*").select(*cols))
