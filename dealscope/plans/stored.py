"""Jobs that store their results: report and dashboard refreshes, the monthly KPI
table, quality tables, flat-file import and export, change-feed merges and the
fitted win-propensity model.

All of them write through a `TableStore` rooted at the session's shared
storage (see `dealscope.sources.store`), in a folder named after the input
data folder, and return what they stored, read back from storage.  Writing a
new version and committing it replaces the previous content as a whole; reruns
with unchanged inputs store equal tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions.periods import Period, period_bounds
from dealscope.model import (
    ACCOUNTS, BASE_TABLES, DEALS, FLAT_EXPORT, MONTHLY_KPIS, SalesModel, load_model, read_table,
)
from dealscope.operators import dashboard, feed, flat, kpi_changes, learn, quality, reach, report
from dealscope.sources.csv import CSV_OPTIONS, read_csv, write_options
from dealscope.sources.store import TableStore
from dealscope.sources.tables import create_tables, read_checked

AS_OF = dt.date(2025, 10, 31)
CSV_READ = {k: v for k, v in CSV_OPTIONS.items() if k not in ("nullValue", "emptyValue", "mode")}

REPORT_RESULTS = ("report_monthly_revenue", "report_by_program", "report_by_region",
                  "report_rep_performance", "recent_deals", "executive_kpis")

DASHBOARD_DATASETS = ("kpi_cards", "kpi_deltas", "kpi_trends", "revenue_vs_target",
                      "top_regions_with_others", "program_mix", "funnel_conversion",
                      "client_acquisition", "recent_deals_feed")


def _checked_model(spark: SparkSession, data_dir: str) -> SalesModel:
    return SalesModel(
        deals=read_checked(spark, data_dir, "deals"),
        accounts=read_checked(spark, data_dir, "accounts"),
        programs=read_checked(spark, data_dir, "programs"),
        reps=read_checked(spark, data_dir, "sales_reps"),
        targets=read_table(spark, data_dir, "targets"))


def _counts(spark: SparkSession, base: str, parts, label: str, fmt: str = "parquet") -> DataFrame:
    """Rows stored in each table of a committed set, read back from storage."""
    def stored_rows(path):
        if fmt == "csv":
            return spark.read.options(**CSV_READ).csv(path)
        return spark.read.format(fmt).load(path)

    frames = [stored_rows(f"{base}/{p}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(p).alias(label), "row_count") for p in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def report_results(m: SalesModel, as_of: dt.date) -> dict[str, DataFrame]:
    """The six weekly report results for as_of, by name."""
    return {
        "report_monthly_revenue": report.report_monthly_revenue(m, as_of),
        "report_by_program": report.report_by_program(m),
        "report_by_region": report.report_by_region(m, 8),
        "report_rep_performance": report.report_rep_performance(m),
        "recent_deals": report.recent_deals(m, 20),
        "executive_kpis": report.executive_kpis(m, as_of),
    }


def weekly_sales_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                        store: TableStore | None = None, fmt: str = "parquet") -> DataFrame:
    """Build the six report results for as_of and store them under a folder named for it.

    `fmt` is "parquet" or "csv" (with a header, for spreadsheet users).  A
    rerun for the same date commits a new version of that date's set, which
    replaces it as a whole; other dates are untouched.
    """
    store = store or TableStore.for_data(spark, data_dir)
    m = _checked_model(spark, data_dir)
    name = f"weekly_report/{as_of.isoformat()}"
    options = write_options() if fmt == "csv" else None
    base = store.write_set(name, report_results(m, as_of), fmt=fmt, options=options)
    return _counts(spark, base, REPORT_RESULTS, "result_name", fmt).select(
        F.lit(as_of).alias("report_date"), "result_name", "row_count")


def formatted_sales_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                           store: TableStore | None = None) -> DataFrame:
    """The weekly report as five sheets of text lines (sheet, line, cells), stored under its date.

    A rerun for the same date replaces its sheets.
    """
    store = store or TableStore.for_data(spark, data_dir)
    m = _checked_model(spark, data_dir)
    results = report_results(m, as_of)
    rate = dashboard.kpi_yoy(m, as_of).where("metric = 'win_rate'").select(F.col("current_value").alias("win_rate"))
    by_revenue = F.col("revenue").desc_nulls_last()
    lines = report.headline_lines("Executive Summary", results["executive_kpis"], rate)
    for sheet, result, order, above in (
            ("Executive Summary", "report_monthly_revenue", [F.to_date("month", "MMM yyyy")], 2),
            ("Program Performance", "report_by_program", [by_revenue, F.col("program_name").asc_nulls_first()], 0),
            ("Regional Breakdown", "report_by_region", list(report.region_order()), 0),
            ("Rep Performance", "report_rep_performance", [by_revenue, F.col("rep_id")], 0),
            ("Recent Deals", "recent_deals", list(report.recent_order()), 0)):
        lines = lines.union(report.sheet_lines(sheet, results[result], order, above))
    name = f"formatted_report/{as_of.isoformat()}"
    store.write(lines, name)
    return store.read(name)


def dashboard_datasets(m: SalesModel, period: Period, program: str | None) -> dict[str, DataFrame]:
    """The nine dashboard datasets for a period, with deals limited to one program name if given."""
    seg = dashboard.filter_segment(m, program=program) if program is not None else m
    _, end = period_bounds(period)
    return {
        "kpi_cards": dashboard.kpi_cards(seg, [period]),
        "kpi_deltas": dashboard.kpi_deltas(seg, period),
        "kpi_trends": dashboard.kpi_trends(seg, end, 13),
        "revenue_vs_target": dashboard.revenue_vs_target(seg, m.targets, period),
        "top_regions_with_others": dashboard.top_regions_with_others(seg, period, 5),
        "program_mix": dashboard.program_mix(seg, period),
        "funnel_conversion": dashboard.funnel_conversion(seg, period),
        "client_acquisition": dashboard.client_acquisition(seg, period),
        "recent_deals_feed": dashboard.recent_deals_feed(seg, 10),
    }


def dashboard_refresh(spark: SparkSession, data_dir: str, period: Period = (2025, "Q3"),
                      program: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Recompute every dashboard dataset for a period and program segment and store them.

    The nine tables are committed as one version, replacing the previous
    refresh as a whole.
    """
    store = store or TableStore.for_data(spark, data_dir)
    m = load_model(spark, data_dir)
    base = store.write_set("dashboard", dashboard_datasets(m, period, program))
    return _counts(spark, base, DASHBOARD_DATASETS, "dataset")


def monthly_kpi_snapshot(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Build the monthly_kpis table from deals and accounts and store it (replacing its content)."""
    store = store or TableStore.for_data(spark, data_dir)
    store.write(dashboard.monthly_kpi_snapshot(load_model(spark, data_dir)), "monthly_kpis")
    return store.read("monthly_kpis", MONTHLY_KPIS)


def _files(*tables: DataFrame) -> str:
    """A digest of the files behind some tables, which changes when any of them is written again."""
    about = [t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct() for t in tables]
    return str(reduce(DataFrame.union, about).agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])


def incremental_monthly_kpis(spark: SparkSession, data_dir: str,
                             store: TableStore | None = None) -> DataFrame:
    """Keep the stored monthly_kpis table current after the change feed.

    Figures are kept as a stored state to which only new edits are applied (see `kpi_changes`), so a run costs
    what the edits touch.  The state is built once for the deals and accounts at hand, and again when their files
    change.  A rerun finds no new edits and stores an equal table, also after a run that broke off.
    """
    store = store or TableStore.for_data(spark, data_dir)
    deals, accounts = (read_table(spark, data_dir, t) for t in ("deals", "accounts"))
    name = f"monthly_kpi_state/{_files(deals, accounts)}"

    def stored_state() -> kpi_changes.State:
        return {part: store.read(name, part=part) for part in ("months", "closes", "edits")}

    if store.current_path(name) is None:
        store.write_set(name, kpi_changes.initial_state(deals, accounts))
    state = stored_state()
    newer = kpi_changes.newer_edits(read_table(spark, data_dir, "deal_updates"), state)
    if not newer.isEmpty():
        store.write_set(name, kpi_changes.changed_state(state, newer, deals, accounts))
    store.write(dashboard.kpi_rows(kpi_changes.months_in_use(stored_state())), "monthly_kpis")
    return store.read("monthly_kpis", MONTHLY_KPIS)


def audit_constraints(spark: SparkSession, data_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Count rule violations of the base tables and store them as a table."""
    store = store or TableStore.for_data(spark, data_dir)
    store.write(quality.audit_constraints(load_model(spark, data_dir)), "constraint_violations")
    return store.read("constraint_violations")


def quarantine_flat_deals(spark: SparkSession, data_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Set aside export rows that fail validation, with a reason, in a quarantine table."""
    store = store or TableStore.for_data(spark, data_dir)
    q = quality.quarantine_flat_deals(read_table(spark, data_dir, "flat_deals"),
                                      read_table(spark, data_dir, "programs"))
    store.write(q, "flat_quarantine")
    return store.read("flat_quarantine")


def _accounts(store: TableStore, spark: SparkSession, data_dir: str) -> DataFrame:
    return store.read("accounts", ACCOUNTS) or read_table(spark, data_dir, "accounts")


def append_new_accounts(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Add accounts for export client names that no account has, in the stored accounts table."""
    store = store or TableStore.for_data(spark, data_dir)
    current = _accounts(store, spark, data_dir)
    store.write(flat.append_new_accounts(current, read_table(spark, data_dir, "flat_deals")),
                "accounts")
    return store.read("accounts", ACCOUNTS)


_PROCESSED = T.StructType([T.StructField("source_file", T.StringType(), False)])
_IMPORTED = T.StructType(list(DEALS.fields) + [T.StructField("source_file", T.StringType()),
                                               T.StructField("line_no", T.LongType())])


def import_flat_exports(spark: SparkSession, exports: DataFrame, data_dir: str,
                        store: TableStore) -> DataFrame:
    """Import export rows (declared all-text schema) into the stored star schema.

    Files already recorded as processed are skipped, so a restart after a
    failure resumes with the unprocessed files and a rerun changes nothing.
    Steps per run: quarantine invalid rows; append accounts for new client
    names; upsert deals by deal_id (latest file and line win); record files.
    """
    processed = store.read("import_processed_files", _PROCESSED)
    rows = exports if processed is None else exports.join(processed, "source_file", "left_anti")
    existing = store.read("imported_deals", _IMPORTED)
    if not rows.isEmpty():
        programs = read_table(spark, data_dir, "programs")
        reps = read_table(spark, data_dir, "sales_reps")
        rejected = quality.quarantine_flat_deals(rows, programs)
        earlier = store.read("import_quarantine")
        if earlier is not None:  # a run that stopped half-way may have left rows of these files
            earlier = earlier.join(rows.select("source_file").distinct(), "source_file", "left_anti")
            rejected = earlier.unionByName(rejected)
        store.write(rejected, "import_quarantine")
        accounts = flat.append_new_accounts(_accounts(store, spark, data_dir), rows)
        store.write(accounts, "accounts")
        accounts = store.read("accounts", ACCOUNTS)
        incoming = flat.import_flat_rows(rows, accounts, programs, reps)
        store.write(flat.upsert_imported(existing, incoming), "imported_deals")
        files = rows.select("source_file").distinct()
        store.write(files if processed is None else processed.unionByName(files),
                    "import_processed_files")
        existing = store.read("imported_deals", _IMPORTED)
    if existing is None:
        return spark.createDataFrame([], DEALS)
    return existing.select(*[f.name for f in DEALS.fields])


def _run_tag() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def import_flat_deals(spark: SparkSession, data_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Import the weekly export rows of `data_dir` into the stored deals and accounts."""
    store = store or TableStore.for_data(spark, data_dir)
    return import_flat_exports(spark, read_checked(spark, data_dir, "flat_deals"), data_dir, store)


def export_flat_deals(spark: SparkSession, data_dir: str,
                      store: TableStore | None = None) -> DataFrame:
    """Write deals as flat CSV (header, names in place of keys) and return the rows read back."""
    store = store or TableStore.for_data(spark, data_dir)
    path = store.write(flat.flatten_deals(load_model(spark, data_dir)), "flat_deals_csv",
                       fmt="csv", options=write_options())
    return read_csv(spark, path, FLAT_EXPORT)


def merge_deal_updates(spark: SparkSession, data_dir: str,
                       store: TableStore | None = None) -> DataFrame:
    """Upsert the change feed into the stored deals table (seeded from the snapshot)."""
    store = store or TableStore.for_data(spark, data_dir)
    current = store.read("deals", DEALS) or read_table(spark, data_dir, "deals")
    merged = feed.merge_deal_updates(current, read_table(spark, data_dir, "deal_updates"))
    store.write(merged, "deals")
    return store.read("deals", DEALS)


KPI_SUMMARY_SQL = """
SELECT YEAR(close_date)                      AS yr,
       QUARTER(close_date)                   AS qtr,
       COUNT(*)                              AS deals_won,
       CAST(SUM(deal_value) AS DECIMAL(22,2)) AS total_revenue,
       CAST(AVG(deal_value) AS DOUBLE)       AS avg_deal_size,
       COUNT(DISTINCT client_id)             AS unique_clients
FROM {deals}
WHERE lower(regexp_replace(stage, '^\\\\s+|\\\\s+$', '')) = 'closed won'
GROUP BY YEAR(close_date), QUARTER(close_date)
"""


def publish_views(m: SalesModel) -> list[str]:
    """Register the base tables and the quarterly KPI view for SQL and reporting tools.

    The view is defined over the registered `deals` view, so it reads the
    current data whenever it is queried.
    """
    spark = m.deals.sparkSession
    m.accounts.createOrReplaceTempView("accounts")
    m.programs.createOrReplaceTempView("programs")
    m.reps.createOrReplaceTempView("sales_reps")
    m.deals.createOrReplaceTempView("deals")
    spark.sql("CREATE OR REPLACE TEMP VIEW vw_kpi_summary AS" + KPI_SUMMARY_SQL.format(deals="deals"))
    return ["accounts", "programs", "sales_reps", "deals", "vw_kpi_summary"]


def publish_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the base tables of `data_dir` and the quarterly KPI view for SQL users.

    Each table is a view over its Parquet path with the declared column types,
    kept in the session's current database, so reporting tools in other sessions
    on the same catalog can query it.  Every query of it (and of `vw_kpi_summary`)
    lists the files again and sees data added since publishing.  Temporary views
    of the same names are dropped, as they would hide these.
    """
    from dealscope.model import BASE_TABLES, SCHEMAS, table_path

    database = f"`{spark.catalog.currentDatabase()}`"
    for name in (*BASE_TABLES, "vw_kpi_summary"):
        spark.catalog.dropTempView(name)
    for name in BASE_TABLES:
        cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in SCHEMAS[name].fields)
        path = table_path(data_dir, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.`{name}` AS SELECT {cols} FROM parquet.`{path}`")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.vw_kpi_summary AS" + KPI_SUMMARY_SQL.format(deals=f"{database}.deals"))
    return list(BASE_TABLES) + ["vw_kpi_summary"]


def publish_bi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the base tables and `vw_kpi_summary`; returns the view's current content."""
    publish_tables(spark, data_dir)
    return spark.table("vw_kpi_summary")


def create_sales_database(spark: SparkSession, data_dir: str, database: str = "sales",
                          store: TableStore | None = None) -> DataFrame:
    """Fill the five tables of a catalog database and create its quarterly KPI view: one row for each.

    Tables and view stay in the catalog for later sessions.  A rerun points the tables at new contents;
    other objects in the database stay.
    """
    store = store or TableStore.for_data(spark, data_dir)
    tables = {name: read_checked(spark, data_dir, name) for name in BASE_TABLES}
    tables["monthly_kpis"] = dashboard.monthly_kpi_snapshot(load_model(spark, data_dir))
    base = store.write_set(f"database/{database}", tables)
    create_tables(spark, database, folders={name: f"{base}/{name}" for name in tables})
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.vw_kpi_summary AS" + KPI_SUMMARY_SQL.format(deals=f"`{database}`.deals"))
    counts = [spark.table(f"`{database}`.{name}").agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
              for name, kind in [*((t, "table") for t in tables), ("vw_kpi_summary", "view")]]
    return reduce(DataFrame.union, counts)


def consolidate_accounts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge accounts of the same company and move their deals; stores both tables as one set."""
    store = store or TableStore.for_data(spark, data_dir)
    accounts, deals = quality.consolidate_accounts(*(read_table(spark, data_dir, t) for t in ("accounts", "deals")))
    store.write_set("consolidated", {"accounts": accounts, "deals": deals})
    return store.read("consolidated", part="accounts")


def deal_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store every state that each deal has been in, with the time it held."""
    store = store or TableStore.for_data(spark, data_dir)
    store.write(feed.deal_history(*(read_table(spark, data_dir, t) for t in ("deals", "deal_updates"))), "deal_history")
    return store.read("deal_history")


def win_propensity_scores(spark: SparkSession, data_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Train the win model on non-held-out closed deals, store it, and score open and held-out deals."""
    store = store or TableStore.for_data(spark, data_dir)
    scores, model = learn.win_propensity(load_model(spark, data_dir))
    model.save(f"{store.root}/models/win_propensity/{_run_tag()}")
    store.write(scores, "win_propensity_scores")
    return store.read("win_propensity_scores")


def client_reach_cube(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store won deals, revenue and distinct clients for every combination of program, region and quarter."""
    store = store or TableStore.for_data(spark, data_dir)
    store.write(reach.client_reach_cube(load_model(spark, data_dir)), "client_reach_cube")
    return store.read("client_reach_cube")


def clients_in_any_period(spark: SparkSession, data_dir: str, spans: tuple[reach.Span, ...] = reach.SPANS,
                          store: TableStore | None = None) -> DataFrame:
    """Store a summary of each month's winning clients, and answer spans of months from the summaries."""
    store = store or TableStore.for_data(spark, data_dir)
    store.write(reach.monthly_clients(read_table(spark, data_dir, "deals")), "monthly_clients")
    return reach.clients_in_spans(store.read("monthly_clients"), spans)
