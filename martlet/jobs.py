"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the mart's Parquet
tables and returns the job's result as a DataFrame.  They compose the plans
in ``martlet.plans``; nothing here collects rows to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import CALENDAR_START
from martlet.operators.dimension import CITY, CUSTOMER, DIMENSIONS, ITEM, fail_on, load_dimension
from martlet.plans import calendar as _calendar
from martlet.plans import catch_up as _catch_up
from martlet.plans import corrections as _corrections
from martlet.plans import facts as _facts
from martlet.plans import history as _history
from martlet.plans import profiles as _profiles
from martlet.plans import quality as _quality
from martlet.plans import retention as _retention
from martlet.plans import set_up as _set_up
from martlet.plans import sketches as _sketches
from martlet.plans import revenue as _revenue
from martlet.plans import staging as _staging
from martlet.plans import warehouse as _warehouse
from martlet.plans import wide as _wide
from martlet.plans import withdrawal as _withdrawal
from martlet.session import reuse, store_root, work_dir
from martlet.sources import landing as _landing
from martlet.sources.store import BatchStore, TableStore
from martlet.streaming import aggregates as _aggregates
from martlet.streaming import ingest as _ingest
from martlet.streaming import watermark as _watermark
from martlet.streaming.ingest import StreamingStaging
from martlet.sources.tables import MartInputs, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> MartInputs:
    return MartInputs.read(spark, tables_dir)


def mart_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """Where the load jobs over a folder of input tables keep their results.

    Each of them writes the next version of its table whole, so a rerun over the
    same inputs changes nothing that a reader sees.
    """
    return TableStore(spark, store_root(spark, tables_dir))


def _staged(spark: SparkSession, tables_dir: str, columns: list[str] = _staging.OUTPUT_COLUMNS) -> DataFrame:
    return _staging.staging_state(_inputs(spark, tables_dir), columns=columns)


def stage_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after applying every landed file, in order, to the snapshot; stored.

    Rejected files change nothing; they are stored as the quarantine, with the rules they break.
    """
    store, i = mart_store(spark, tables_dir), _inputs(spark, tables_dir)
    cleaned = _staging.cleaned_rows(_staging.landed_rows(i.order_log_inc, i.order_log_inc_v1))
    files = _staging.file_order(i.increment_files)
    quarantine = store.prepare(_warehouse.QUARANTINE, _staging.rejected_files(cleaned).join(files, "file_name"))
    rows = _staging.accepted_rows(cleaned, files, store.read_written(quarantine))
    staged = _staging.apply_rows(_staging.snapshot_state(i.user_order_log), rows, _staging.OUTPUT_COLUMNS)
    store.publish({_warehouse.QUARANTINE: quarantine, _warehouse.STAGING: store.prepare(_warehouse.STAGING, staged)})
    return store.read(_warehouse.STAGING)


def sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One signed fact per staging key, with a surrogate id; stored.

    Every date must lie in the calendar, and every item and customer must be in its
    dimension or fit to be inserted there; otherwise the load fails and stores nothing.
    As in the daily load, a new key takes its names from the first business day that
    has it, so one that is renamed later is no conflict.
    """
    store = mart_store(spark, tables_dir)
    staged = store.read_written(store.prepare("fact_staging", _staged(spark, tables_dir)))
    given = _dims(spark, tables_dir)
    arrived = staged.withColumn("from_day", F.coalesce("batch_date", F.lit(CALENDAR_START)))
    dims = {}
    for spec in (CUSTOMER, ITEM):
        new = reuse(_history.dimension_growth(spec, given[spec.name], arrived))
        fail_on(spec.name, _history.failing_keys(spec, new))
        dims[spec.name] = given[spec.name].select(spec.key).unionByName(new.select(spec.key))
    store.publish({_warehouse.FACTS: _warehouse.prepare_facts(store, staged, dims)})
    return store.read(_warehouse.FACTS)


def _signed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts.signed_facts(_staging.staging_state(_inputs(spark, tables_dir), columns=_facts.FACT_SOURCES))


def classify_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with its ISO week, weekly order count, class and refund flag."""
    return _retention.classify_sales(_signed_facts(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retention report per ISO week date label and item, stored and fully refreshed.

    The report is written as the next version of the stored table (created on
    the first refresh) and read back.
    """
    return _warehouse.refresh_report(mart_store(spark, tables_dir), _signed_facts(spark, tables_dir))


def customer_retention_iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retention report at true weekly grain (ISO year and week)."""
    return _retention.retention_report(_signed_facts(spark, tables_dir), "iso_week")


# ---------------------------------------------------------------- dimensions

def _dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, tables_dir, spec.name) for spec in DIMENSIONS}


def _load(spec, spark: SparkSession, tables_dir: str, staged: DataFrame | None = None) -> DataFrame:
    dim = read_table(spark, tables_dir, spec.name)
    if staged is None:
        staged = _staged(spark, tables_dir, spec.columns[1:])
    loaded = load_dimension(spec, dim, staged)
    return mart_store(spark, tables_dir).write(spec.name, loaded)


def load_d_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dimension after adding cities first seen in staging."""
    return _load(CITY, spark, tables_dir)


def load_d_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after adding customers first seen in staging."""
    return _load(CUSTOMER, spark, tables_dir)


def load_d_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item dimension after adding items first seen in staging."""
    return _load(ITEM, spark, tables_dir)


# ------------------------------------------------------------------- quality

def increment_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row that breaks a staging rule, with the rule."""
    i = _inputs(spark, tables_dir)
    return _quality.increment_rule_violations(i.order_log_inc, i.order_log_inc_v1)


def dimension_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated surrogate ids or natural keys in the stored dimensions."""
    return _quality.dimension_key_duplicates(_dims(spark, tables_dir))


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New staging keys that would make a dimension load fail."""
    return _quality.dimension_conflicts(_dims(spark, tables_dir), _staged(spark, tables_dir))


def dimension_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged names too wide for the dimension columns."""
    return _quality.dimension_width_violations(_staged(spark, tables_dir))


def staging_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the staging load rejects: one row per file and rule, with the lines breaking it."""
    i = _inputs(spark, tables_dir)
    return _quality.quarantine_report(i.increment_files, i.order_log_inc, i.order_log_inc_v1)


def fact_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension for every day from the first to the last fact date."""
    facts = _signed_facts(spark, tables_dir)
    first, last = facts.agg(F.min("fact_date"), F.max("fact_date")).first()
    if first is None:
        return _calendar.calendar_dimension(spark).limit(0)
    return _calendar.calendar_dimension(spark, first, last)


def fact_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose item, customer or city is missing from the stored dimensions."""
    return _quality.fact_orphans(_signed_facts(spark, tables_dir), _dims(spark, tables_dir))


def out_of_calendar_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events dated outside the calendar."""
    return _facts.out_of_calendar(_staged(spark, tables_dir))


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file manifest against the landed rows."""
    i = _inputs(spark, tables_dir)
    return _quality.manifest_reconciliation(i.increment_files, i.order_log_inc, i.order_log_inc_v1)


# ------------------------------------------------------------------ profiles

def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once."""
    i = _inputs(spark, tables_dir)
    return _profiles.duplicate_deliveries(i.order_log_inc, i.order_log_inc_v1)


def in_file_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys on several lines of one file."""
    i = _inputs(spark, tables_dir)
    return _profiles.in_file_key_repeats(i.order_log_inc, i.order_log_inc_v1)


def name_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose names are spelled several ways in staging."""
    return _profiles.name_spelling_variants(_staged(spark, tables_dir))


def status_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status values of the current layout."""
    return _profiles.status_value_counts(_inputs(spark, tables_dir).order_log_inc)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business day, how many landed events are older than the day before."""
    i = _inputs(spark, tables_dir)
    return _profiles.late_arrival_profile(i.order_log_inc, i.order_log_inc_v1)


def _versions(spark: SparkSession, tables_dir: str, columns: list[str] = _staging.STATE_COLUMNS) -> DataFrame:
    return _staging.file_versions(_inputs(spark, tables_dir), columns)


def resent_key_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What later sends of an order key changed."""
    return _profiles.resent_key_changes(_versions(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How statuses moved between a key's first and final version."""
    return _profiles.status_transitions(_versions(spark, tables_dir))


def refund_lag_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a sale's business day and the resend that refunded it."""
    return _profiles.refund_lag_days(_versions(spark, tables_dir))


def staging_merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applied file: keys inserted, updated and unchanged in staging."""
    return _profiles.staging_merge_audit(_versions(spark, tables_dir))


def new_entities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities, customers and items each business day brings for the first time."""
    i = _inputs(spark, tables_dir)
    cleaned = _staging.cleaned_rows(_staging.landed_rows(i.order_log_inc, i.order_log_inc_v1))
    files = _staging.accepted_files(cleaned, _staging.file_order(i.increment_files))
    rows = _staging.accepted_rows(cleaned, _staging.file_order(i.increment_files))
    days = files.select("batch_date").distinct()
    return _profiles.new_entities_per_day(rows, days, i.user_order_log)


def customer_city_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers ordering from several cities."""
    return _revenue.customer_city_moves(_staged(spark, tables_dir))


# ------------------------------------------------------------------- revenue

def _fact_slice(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_signed_facts(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


net_revenue_by_city_month = _fact_slice(_revenue.net_revenue_by_city_month)
net_revenue_by_item_week = _fact_slice(_revenue.net_revenue_by_item_week)
revenue_rollup_calendar = _fact_slice(_revenue.revenue_rollup_calendar)
weekday_revenue = _fact_slice(_revenue.weekday_revenue)
daily_sales_summary = _fact_slice(_revenue.daily_sales_summary)
top_items_by_month = _fact_slice(_revenue.top_items_by_month)
top_customers_by_revenue = _fact_slice(_revenue.top_customers_by_revenue)
refund_summary_by_item = _fact_slice(_revenue.refund_summary_by_item)
refund_rate_by_city_month = _fact_slice(_revenue.refund_rate_by_city_month)
weekly_active_customers = _fact_slice(_revenue.weekly_active_customers)
first_purchase_cohorts = _fact_slice(_revenue.first_purchase_cohorts)
repeat_purchase_rate_by_month = _fact_slice(_revenue.repeat_purchase_rate_by_month)
customer_lifetime_summary = _fact_slice(_revenue.customer_lifetime_summary)
customer_order_gaps = _fact_slice(_revenue.customer_order_gaps)


def net_revenue_by_city_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per city, named by the city dimension after its load."""
    return _revenue.net_revenue_by_city_name(_signed_facts(spark, tables_dir), load_d_city(spark, tables_dir))


# ------------------------------------------------------------- through time

# Last business day of the legacy file layout.
LAST_LEGACY_DAY = _dt.date(2024, 3, 31)
# A mid-quarter legacy day whose files are re-delivered after all later ones.
REPLAY_DAY = _dt.date(2024, 2, 15)
# Day up to which the stored report is built before the incremental refresh.
REFRESH_FROM_DAY = _dt.date(2024, 12, 15)
# Business days whose deliveries the source declared wrong.
WITHDRAWN_FROM, WITHDRAWN_THROUGH = _dt.date(2024, 11, 1), _dt.date(2024, 11, 30)


def staging_as_of_date(spark: SparkSession, tables_dir: str, day: _dt.date = LAST_LEGACY_DAY) -> DataFrame:
    """Staging after applying only the files of business days up to ``day``."""
    return _staging.stage_increments(_inputs(spark, tables_dir), through=day)


def replay_past_batch(spark: SparkSession, tables_dir: str, day: _dt.date = REPLAY_DAY) -> DataFrame:
    """Staging after re-delivering ``day``'s files once all later files were applied."""
    i = _inputs(spark, tables_dir)
    state = _staging.staging_state(i, by_key=True)
    cleaned = _staging.cleaned_rows(_staging.landed_rows(i.order_log_inc, i.order_log_inc_v1))
    files = _staging.file_order(i.increment_files).where(F.col("batch_date") == F.lit(day))
    replayed = _staging.apply_again(state, _staging.accepted_rows(cleaned, files))
    return replayed.select(*_staging.OUTPUT_COLUMNS)


def _day_rows(i: MartInputs, columns: list[str] = _staging.STATE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    days = _history.business_days(i.increment_files)
    first = days.agg(F.min("batch_date")).first()[0]
    cleaned = _staging.cleaned_rows(_staging.landed_rows(i.order_log_inc, i.order_log_inc_v1))
    rows = _staging.accepted_rows(cleaned, _staging.file_order(i.increment_files))
    state = _staging.snapshot_state(i.user_order_log).unionByName(rows.select(*_staging.STATE_COLUMNS))
    return _history.day_versions(state, first, columns), days


def fact_append_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact size and total after each day of the append-all-staging-daily load."""
    day_rows, days = _day_rows(_inputs(spark, tables_dir))
    return _history.fact_append_replay(day_rows, days)


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale month's revenue as known at the end of every month with deliveries, and its change."""
    day_rows, days = _day_rows(_inputs(spark, tables_dir))
    return _history.revenue_restatement(day_rows, days)


def retention_append_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retention report over facts re-appended from all of staging every day."""
    day_rows, days = _day_rows(_inputs(spark, tables_dir), _facts.FACT_SOURCES)
    facts = _facts.signed_facts(_history.with_copies(day_rows, days), keep=("copies",))
    return _retention.retention_report(facts, "day")


def d_customer_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension grown day by day, with the day each customer was inserted."""
    return _daily_dimension(CUSTOMER, spark, tables_dir)


def _daily_dimension(spec, spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    dim = read_table(spark, tables_dir, spec.name)
    day_rows, _ = _day_rows(i)
    growth = reuse(_history.dimension_growth(spec, dim, day_rows))
    return _history.grown_dimension(spec, dim, growth, _history.first_failure(growth))


def d_item_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item dimension grown day by day, with the day each item was inserted."""
    return _daily_dimension(ITEM, spark, tables_dir)


def d_city_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dimension grown day by day, with the day each city was inserted."""
    return _daily_dimension(CITY, spark, tables_dir)


def d_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name a customer has had and the business days it was in force; stored."""
    names = _history.customer_names(_versions(spark, tables_dir, _history.NAME_SOURCES))
    return mart_store(spark, tables_dir).write("d_customer_history", names)


def staging_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with the business days it was in force: one row per key and change day.

    ``valid_from`` is the business day whose files wrote the row (the first
    business day for snapshot rows), ``valid_to`` the day a later file replaced
    it (NULL while current).  Staging as of any day D is the rows with
    valid_from <= D < valid_to.
    """
    day_rows, _ = _day_rows(_inputs(spark, tables_dir))
    return day_rows.select(
        *_staging.OUTPUT_COLUMNS,
        F.col("from_day").alias("valid_from"),
        F.col("to_day").alias("valid_to"),
    )


def retention_incremental_refresh(
    spark: SparkSession, tables_dir: str, start_day: _dt.date = REFRESH_FROM_DAY
) -> DataFrame:
    """The stored report after refreshing only the week numbers later files touch."""
    root = work_dir(spark, "retention_refresh")
    return _warehouse.incremental_refresh(spark, _inputs(spark, tables_dir), root, start_day)


def retention_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ISO week number, fact total against the report's new plus returning revenue."""
    facts = _signed_facts(spark, tables_dir)
    return _retention.revenue_reconciliation(facts, _retention.retention_report(facts, "day"))


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole daily load for every business day into a fresh warehouse; the report."""
    root = work_dir(spark, "daily_run")
    return _warehouse.run_daily_load(spark, _inputs(spark, tables_dir), _dims(spark, tables_dir), root)


def daily_run_failure_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables after each run of a load that fails on some days until their files are corrected."""
    root = work_dir(spark, "failure_resume")
    resent = read_table(spark, tables_dir, "order_log_2025")
    return _warehouse.load_with_corrections(
        spark, _inputs(spark, tables_dir), resent, _dims(spark, tables_dir), root
    )


def catch_up_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each nightly run loads when it takes the files that landed that day, however late they are."""
    root = work_dir(spark, "catch_up")
    return _catch_up.run_catch_up(spark, _inputs(spark, tables_dir), _dims(spark, tables_dir), root)


def set_up_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables of a new mart after each step of its first load."""
    root = work_dir(spark, "set_up")
    return _set_up.set_up_mart(spark, _inputs(spark, tables_dir), _dims(spark, tables_dir), root)


def withdraw_deliveries(
    spark: SparkSession, tables_dir: str, first: _dt.date = WITHDRAWN_FROM, last: _dt.date = WITHDRAWN_THROUGH
) -> DataFrame:
    """The orders that change when the deliveries of a period are taken back from a loaded mart."""
    i, store = _inputs(spark, tables_dir), TableStore(spark, work_dir(spark, "withdrawal"))
    _withdrawal.first_state(store, i)
    return _withdrawal.withdraw_deliveries(store, i, first, last)


def sales_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact with its calendar, city, item and customer attributes; stored."""
    store = mart_store(spark, tables_dir)
    columns = [*_facts.FACT_SOURCES, *CITY.attributes, *ITEM.attributes]
    staged = store.read_written(store.prepare("wide_staging", _staged(spark, tables_dir, columns)))
    cities, items = (_load(spec, spark, tables_dir, staged) for spec in (CITY, ITEM))
    names = _history.customer_names(_versions(spark, tables_dir, _history.NAME_SOURCES))
    return store.write("sales_wide", _wide.sales_wide_table(_facts.signed_facts(staged), cities, items, names))


def match_refunds_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds that came under an order key of their own, each with the sale it returns."""
    other = F.count_if(~F.col("status").eqNullSafe("refunded"))
    refunds = _versions(spark, tables_dir, ["status"]).groupBy("uniq_id").agg(other.alias("other")).where("other = 0")
    staged = _staging.staging_state(_inputs(spark, tables_dir), columns=_facts.FACT_SOURCES, by_key=False)
    return _wide.match_refunds(staged, refunds)


def late_correction_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, how many stored report rows its corrections and its new orders change."""
    return _corrections.late_correction_impact(_inputs(spark, tables_dir))


def increment_of_day(spark: SparkSession, tables_dir: str, day: _dt.date | None = None) -> DataFrame:
    """One business day's increment, cleaned and typed as the load takes it; by default of the latest day."""
    return _staging.increment_of_day(_inputs(spark, tables_dir), day)


def extend_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored calendar of the snapshot's days, extended to the mart's whole range."""
    dates = _inputs(spark, tables_dir).user_order_log.agg(
        F.to_date(F.min("date_time")).alias("first"), F.to_date(F.max("date_time")).alias("last")
    ).first()
    store = TableStore(spark, work_dir(spark, "calendar"))
    if dates["first"] is not None:
        store.write("d_calendar", _calendar.calendar_dimension(spark, dates["first"], dates["last"]))
    return _calendar.extended_calendar(store)


# ------------------------------------------------------------------- landing

def land_increment_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landed file back as its headed CSV, then read all CSVs back as text."""
    i = _inputs(spark, tables_dir)
    root = work_dir(spark, "landing")
    _landing.land_files(i.order_log_inc, "v2", root)
    _landing.land_files(i.order_log_inc_v1, "v1", root)
    back = _landing.read_landed(spark, root, "v2").unionByName(_landing.read_landed(spark, root, "v1"))
    return back.drop("batch_date")


# ----------------------------------------------------------------- streaming

# Files each layout's stream takes per micro-batch in the named streaming jobs.
STREAM_FILES_PER_TRIGGER = 64


def _streaming(spark: SparkSession, tables_dir: str, name: str, derived=None, fail_after=None):
    i = _inputs(spark, tables_dir)
    root = work_dir(spark, name)
    landing = f"{root}/landing"
    _landing.land_files(i.order_log_inc, "v2", landing, "gzip")
    _landing.land_files(i.order_log_inc_v1, "v1", landing, "gzip")
    store = BatchStore(spark, f"{root}/tables")
    stream = StreamingStaging(spark, i.increment_files, i.user_order_log, store, derived or {}, fail_after)
    return stream, landing, f"{root}/checkpoint"


def staging_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging maintained by a file stream over the landed CSVs."""
    stream, landing, checkpoint = _streaming(spark, tables_dir, "stream_ingest")
    stream.run(landing, checkpoint, STREAM_FILES_PER_TRIGGER)
    return stream.staging()


def staging_stream_restart(spark: SparkSession, tables_dir: str, stop_after: int = 2) -> DataFrame:
    """The streaming load stopped after ``stop_after`` micro-batches, then restarted from its checkpoint."""
    stream, landing, checkpoint = _streaming(spark, tables_dir, "stream_restart", fail_after=stop_after)
    try:
        stream.run(landing, checkpoint, STREAM_FILES_PER_TRIGGER)
    except Exception as stopped:
        if "stopped on purpose" not in str(stopped):
            raise
    stream.fail_after_batches = None
    stream.run(landing, checkpoint, STREAM_FILES_PER_TRIGGER)
    return stream.staging()


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day net revenue, kept current while files stream in."""
    stream, landing, checkpoint = _streaming(
        spark, tables_dir, "stream_daily_revenue", {"daily_revenue": _aggregates.DAILY_REVENUE}
    )
    stream.run(landing, checkpoint, STREAM_FILES_PER_TRIGGER)
    return _aggregates.daily_revenue_view(stream.store.read_all("daily_revenue"))


def stream_customer_week_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer and ISO week number, kept current while files stream in."""
    stream, landing, checkpoint = _streaming(
        spark, tables_dir, "stream_week_orders", {"customer_week_orders": _aggregates.CUSTOMER_WEEK_ORDERS}
    )
    stream.run(landing, checkpoint, STREAM_FILES_PER_TRIGGER)
    return _aggregates.customer_week_orders_view(stream.store.read_all("customer_week_orders"))


def stream_retention_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retention report with estimated customer counts, kept current on the stream."""
    stream, landing, checkpoint = _streaming(
        spark, tables_dir, "stream_retention", {"retention_approx": _aggregates.APPROX_REPORT}
    )
    stream.run(landing, checkpoint, STREAM_FILES_PER_TRIGGER)
    return _aggregates.retention_view(stream.store.read_all("retention_approx"))


def stream_event_day_counts_with_watermark(
    spark: SparkSession, tables_dir: str, lateness: str = "1 day", files_per_batch: int = STREAM_FILES_PER_TRIGGER
) -> DataFrame:
    """Rows per event day from the landed-file stream, each day closed by the watermark, and its rows that came too late.

    Files stream in the order of their business days, ``files_per_batch`` at a time.
    """
    i = _inputs(spark, tables_dir)
    root = work_dir(spark, "stream_event_days")
    landing = f"{root}/landing"
    _landing.land_files(i.order_log_inc, "v2", landing)
    _landing.land_files(i.order_log_inc_v1, "v1", landing)
    _landing.date_by_business_day(spark, landing)
    counts = _watermark.event_day_counts(_watermark.event_times(spark, landing, files_per_batch), lateness)
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/counts")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    closed = spark.read.schema("event_day date, rows bigint").parquet(f"{root}/counts")
    landed = [_landing.read_landed(spark, landing, layout).select("date_time") for layout in ("v2", "v1")]
    return _watermark.with_dropped_rows(closed, landed[0].unionByName(landed[1]))


# --------------------------------------------------------------- sketches

def approx_distinct_customers_by_item_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per item and fact date."""
    return _sketches.approx_distinct_customers_by_item_day(_signed_facts(spark, tables_dir))


def approx_weekly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active customers per ISO year-week."""
    return _sketches.approx_weekly_active_customers(_signed_facts(spark, tables_dir))


def approx_amount_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of signed amounts per city."""
    return _sketches.approx_amount_quantiles_by_city(_signed_facts(spark, tables_dir))


def approx_top_items_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items carrying at least one percent of all sold quantity."""
    return _sketches.top_items_by_quantity_share(_signed_facts(spark, tables_dir))


def approx_retention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retention report with estimated customer counts and exact sums."""
    return _retention.retention_report(_signed_facts(spark, tables_dir))
