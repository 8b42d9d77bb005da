"""The whole platform in one run: broker messages into bronze, then silver, gold and their gates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens import DEFAULT_AS_OF
from storelens.operators import gold
from storelens.plans.jobs import refresh_advanced
from storelens.plans.tables import Sources
from storelens.session import new_run_folder
from storelens.sources.schemas import BRONZE, EVENT_TABLES
from storelens.sources.sinks import read_batches, read_table
from storelens.streaming import router


def ingest_and_refresh(spark: SparkSession, root: str, out: str | None = None,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Ingest the messages of folder `root`, rebuild all tables with them, and return the daily executive KPIs.

    Accepted sales and events are appended to the bronze tables under `out/bronze`, failed messages go to their
    dead-letter and quarantine tables there. The tables in `root` stay as they are: the refresh reads both. A run with
    the same `out` goes on where the last one stopped and appends no message twice. The first failed gate stops it.
    """
    out = (out or new_run_folder(spark, "ingest_and_refresh")).rstrip("/")
    router.ingest_pos_sales(spark, root, f"{out}/bronze", f"{out}/checkpoints/pos_sales")
    router.route_retail_events(spark, root, f"{out}/bronze", f"{out}/checkpoints/events")
    src = Sources(spark, root, as_of)
    for table in ["sales_raw_enterprise", *EVENT_TABLES.values()]:
        src.append(table, read_batches(spark, f"{out}/bronze/{table}", BRONZE[table]).select(*BRONZE[table].names))
    refresh_advanced(spark, root, f"{out}/tables", as_of, src)
    schema = gold.realtime_executive_kpi(src.sales_unified_clean).schema
    return read_table(spark, f"{out}/tables/realtime_executive_kpi", schema)
