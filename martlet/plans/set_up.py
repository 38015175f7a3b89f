"""The mart's first load: declared tables, then their rows, then the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.operators.dimension import DIMENSIONS, DimensionLoadError, load_dimension
from martlet.plans.calendar import calendar_dimension, insert_missing_days
from martlet.plans.facts import FACT_COLUMNS, with_fact_dates
from martlet.plans.staging import STATE_COLUMNS, snapshot_state, staging_state
from martlet.plans.warehouse import (
    FACTS,
    REPORT,
    STAGING,
    FactLoadError,
    prepare_facts,
    prepare_report,
    refresh_report,
    stored_totals,
)
from martlet.session import reuse
from martlet.sources.store import TableStore
from martlet.sources.tables import SCHEMAS, USER_ORDER_LOG, MartInputs, empty_table

CALENDAR = "d_calendar"
FACT_TYPES = (
    "id bigint, uniq_id string, date_id int, item_id bigint, customer_id bigint, city_id bigint, "
    "quantity bigint, payment_amount decimal(10,2)"
)


def declared_tables(spark: SparkSession) -> dict[str, StructType]:
    """Columns and types of the tables that start without rows."""
    staging = snapshot_state(empty_table(spark, SCHEMAS[USER_ORDER_LOG])).select(*STATE_COLUMNS)
    facts = empty_table(spark, FACT_TYPES).select(*FACT_COLUMNS)
    dims = {spec.name: empty_table(spark, SCHEMAS[spec.name]).schema for spec in DIMENSIONS}
    return {STAGING: staging.schema, **dims, FACTS: facts.schema}


def create_mart(store: TableStore) -> set[str]:
    """Create what is missing and return its names; existing tables stay as they are.

    The calendar gets the days it lacks.  The report is computed from the stored facts,
    but only if there is none.
    """
    created = set(store.create(declared_tables(store.spark)))
    calendar, days = store.read(CALENDAR), calendar_dimension(store.spark)
    missing = days if calendar is None else insert_missing_days(calendar, days)
    if not missing.isEmpty():
        store.publish({CALENDAR: store.prepare(CALENDAR, missing, append=True)})
    if calendar is None:
        created.add(CALENDAR)
    if store.version(REPORT) == 0:
        store.publish({REPORT: prepare_report(store, with_fact_dates(store.read(FACTS)))})
        created.add(REPORT)
    return created


def after_step(store: TableStore, step: int, created: set[str]) -> DataFrame:
    """Every table as it is now: ``step, table_name, created, rows, total``."""
    names = (STAGING, CALENDAR, *(spec.name for spec in DIMENSIONS), FACTS, REPORT)
    totals = [
        stored_totals(store, (name,)).select(
            F.lit(step).alias("step"), "table_name", F.lit(name in created).alias("created"), "rows", "total"
        )
        for name in names
    ]
    return reuse(reduce(DataFrame.unionByName, totals))


def set_up_mart(spark: SparkSession, inputs: MartInputs, dims: dict[str, DataFrame], root: str) -> DataFrame:
    """Create the mart under ``root``, load it for the first time and refresh its report.

    Four steps: create the tables; load staging, dimensions and facts, without the
    report; create again, which changes nothing; refresh the report.  Returns each
    table after each finished step.  A failing load ends the process, and its tables
    stay as they were.
    """
    store = TableStore(spark, root)
    steps = [after_step(store, 1, create_mart(store))]
    try:
        tables = {STAGING: store.prepare(STAGING, staging_state(inputs, by_key=False))}
        staged = store.read_written(tables[STAGING])
        loaded = {spec.name: store.prepare(spec.name, load_dimension(spec, dims[spec.name], staged)) for spec in DIMENSIONS}
        known = {name: store.read_written(dim) for name, dim in loaded.items()}
        store.publish(tables | loaded | {FACTS: prepare_facts(store, staged, known)})
    except (DimensionLoadError, FactLoadError):
        return steps[0]
    steps.append(after_step(store, 2, set()))
    steps.append(after_step(store, 3, create_mart(store)))
    refresh_report(store, with_fact_dates(store.read(FACTS)))
    steps.append(after_step(store, 4, set()))
    store.register("mart_")
    return reduce(DataFrame.unionByName, steps)
