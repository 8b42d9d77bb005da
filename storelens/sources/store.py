"""A store of bronze tables that can be emptied without deleting anything.

Each table is a folder of numbered versions. Replacing a table adds an empty version, which readers take from then on;
the rows of older versions stay on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.schemas import BRONZE, EVENT_TABLES
from storelens.sources.sinks import VersionedTable, event_date

BATCH_TABLES = ["customers_raw", "products_raw", "stores_raw", "inventory_raw_enterprise", "promotions_raw",
                "sales_raw_enterprise", "returns_raw", "sales_raw", "inventory_raw", "customer_raw"]
# Tables that streams append to, with the instant whose date partitions them.
STREAM_TABLES = {table: "event_timestamp" for table in EVENT_TABLES.values()} | {"failed_retail_events": "failed_timestamp"}


def put_table(spark: SparkSession, store: str, name: str, rows: DataFrame) -> None:
    """Make `rows` the contents of a bronze table; event tables are partitioned by date."""
    table = VersionedTable(spark, f"{store}/{name}")
    version = max(table.versions(), default=-1) + 1
    if name in STREAM_TABLES:
        table.commit(rows.withColumn("event_date", event_date(STREAM_TABLES[name])), version, ["event_date"])
    else:
        table.commit(rows, version)


def create_bronze_tables(spark: SparkSession, store: str) -> DataFrame:
    """Create all typed bronze tables in the folder `store`: batch tables empty, stream tables only where absent.

    Returns a row per table with its kind, number of columns and number of rows.
    """
    found = []
    for name in [*BATCH_TABLES, *STREAM_TABLES]:
        table = VersionedTable(spark, f"{store}/{name}", BRONZE[name])
        if name in BATCH_TABLES or not table.versions():
            put_table(spark, store, name, spark.createDataFrame([], BRONZE[name]))
        kind = "BATCH" if name in BATCH_TABLES else "STREAM"
        found.append((name, kind, len(BRONZE[name]), table.current().count()))
    return spark.createDataFrame(found, "table_name string, table_kind string, column_count int, row_count bigint")
