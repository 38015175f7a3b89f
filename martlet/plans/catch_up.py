"""Nightly runs over whatever files have arrived, however late.

A run takes the files that landed on its date, whatever their business day.
Nights are not loaded one by one: each key's versions by landing date give
staging after every run, the run that inserts each new dimension key and the
first run that would fail.  The stored tables then move to the last run that
finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.values import signed_amount
from martlet.operators.dimension import DIMENSIONS
from martlet.plans import history
from martlet.plans.staging import STATE_COLUMNS, accepted_rows, cleaned_rows, landed_rows, snapshot_state
from martlet.plans.warehouse import LOADED_FILES, STAGING, pending_files, prepare_log, prepare_mart
from martlet.session import reuse
from martlet.sources.store import TableStore
from martlet.sources.tables import MartInputs

RUNS = "catch_up_runs"
RUN_COLUMNS = (
    "run_date date, files_loaded bigint, files_rejected bigint, late_files bigint, "
    "staging_rows bigint, net_revenue decimal(38,2)"
)


def files_per_run(files: DataFrame, rejected: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Per run date, how many files it loads, rejects and takes late.

    A file is late if an earlier run has taken one of a later business day.  The
    window runs over one row per night.
    """
    nights = files.groupBy("run_date").agg(F.max("batch_date").alias("newest"))
    before = F.max("newest").over(Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1))
    stored = loaded.agg(F.max("batch_date")).first()[0] if loaded is not None else None
    nights = nights.select("run_date", F.greatest(before, F.lit(stored).cast("date")).alias("seen"))
    marked = files.join(nights, "run_date").join(rejected.withColumn("bad", F.lit(True)), "file_name", "left")
    return marked.groupBy("run_date").agg(
        F.count(F.when(F.col("bad").isNull(), 1)).alias("files_loaded"),
        F.count("bad").alias("files_rejected"),
        F.count(F.when(F.col("batch_date") < F.col("seen"), 1)).alias("late_files"),
    )


def with_running_totals(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Add rows and signed revenue of staging after each run.

    A version adds itself on the night it comes and takes itself back on the
    night that replaces it, so only one row per night is left to sum up.
    """
    amount = signed_amount(F.col("payment_amount"), F.col("status"))
    steps = F.array(
        *(F.struct(F.col(day).alias("run_date"), F.lit(sign).alias("sign")) for day, sign in (("from_day", 1), ("to_day", -1)))
    )
    changes = (
        versions.select(amount.alias("amount"), F.explode(steps).alias("step"))
        .select("amount", "step.*")
        .where("run_date IS NOT NULL")
        .groupBy("run_date")
        .agg(
            F.sum("sign").alias("rows"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("priced"),
            F.sum(F.col("amount") * F.col("sign")).alias("revenue"),
        )
    )
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    rows, priced, revenue = (F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("rows", "priced", "revenue"))
    return runs.join(changes, "run_date", "left").select(
        *runs.columns, rows.cast("bigint").alias("staging_rows"), F.when(priced > 0, revenue).cast("decimal(38,2)").alias("net_revenue")
    )


def run_catch_up(spark: SparkSession, inputs: MartInputs, dims: dict[str, DataFrame], root: str) -> DataFrame:
    """Bring the mart stored under ``root`` up to date, one run per landing date; returns all runs so far.

    Files that a finished run has taken are never taken again.  A run with a new
    dimension key of several spellings or too wide a name, or with an event
    outside the calendar, ends the process: it and later runs store nothing and
    have no row, and their files stay pending.
    """
    store = TableStore(spark, root)
    files = reuse(pending_files(store, inputs.increment_files, None).withColumn("run_date", F.to_date("landed_at")))
    earlier = store.read(RUNS)
    if earlier is None:
        earlier = spark.createDataFrame([], RUN_COLUMNS)
    first = files.agg(F.min("run_date")).first()[0]
    if first is None:
        return earlier

    state = store.read(STAGING)
    if state is None:
        state = snapshot_state(inputs.user_order_log)
    current = {spec.name: store.read(spec.name) for spec in DIMENSIONS}
    current = {name: df if df is not None else dims[name] for name, df in current.items()}

    cleaned = cleaned_rows(landed_rows(inputs.order_log_inc, inputs.order_log_inc_v1))
    rows = accepted_rows(cleaned, files.drop("run_date"))
    both = state.select(*STATE_COLUMNS).unionByName(rows.select(*STATE_COLUMNS))
    versions = store.read_written(store.prepare("arrival_versions", history.arrival_versions(both, first)))

    growth = {spec.name: reuse(history.dimension_growth(spec, current[spec.name], versions)) for spec in DIMENSIONS}
    undated = history.first_undated(versions)
    stop = min((d for d in (history.first_failure(*growth.values()), undated) if d is not None), default=None)
    finished = files if stop is None else files.where(F.col("run_date") < F.lit(stop))
    last = finished.agg(F.max("run_date")).first()[0]
    if last is None:
        return earlier

    rejected = cleaned.where("bad").select("file_name").distinct()
    runs = with_running_totals(files_per_run(finished, rejected, store.read(LOADED_FILES)), versions)
    grown = {spec.name: history.grown_dimension(spec, current[spec.name], growth[spec.name], stop) for spec in DIMENSIONS}
    tables = prepare_mart(store, history.as_of(versions, last), grown)
    tables |= prepare_log(store, cleaned, finished.drop("run_date"))
    store.publish(tables | {RUNS: store.prepare(RUNS, runs, append=True)})
    return store.read(RUNS)
