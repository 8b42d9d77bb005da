"""The data-quality audit as a job: quarantined rows and counts per check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.audit import SALES_CHECKS, STOCK_CHECKS, failed_sales, failed_stock
from storelens.plans.tables import Sources
from storelens.session import new_run_folder
from storelens.sources.sinks import read_table


def data_quality_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every check on sales and stock; return each failing row's table, id and failed checks.

    Writes two tables into the new folder `out`: `quarantine` has the failing rows whole (columns of the other table are
    null), and `check_counts` the rows checked and failed for every check, those without failures included.
    """
    src = Sources(spark, root)
    out = out or new_run_folder(spark, "data_quality_audit")
    sales = failed_sales(src.sales, src.products, src.customers).select(
        F.lit("sales_raw_enterprise").alias("table_name"), F.col("transaction_id").alias("record_id"), "*")
    stock = failed_stock(src.inventory).select(
        F.lit("inventory_raw_enterprise").alias("table_name"), F.col("inventory_id").alias("record_id"), "*")
    failing = sales.unionByName(stock, allowMissingColumns=True)
    failing.write.partitionBy("table_name").parquet(f"{out}/quarantine")
    quarantine = read_table(spark, f"{out}/quarantine", failing.schema)

    checked = [(SALES_CHECKS, src.sales.count()), (STOCK_CHECKS, src.inventory.count())]
    checks = spark.createDataFrame([(name, rows) for names, rows in checked for name in names],
                                   "check_name string, rows_checked long")
    failed = quarantine.select(F.explode("failed_checks").alias("check_name")).groupBy("check_name").count()
    (checks.join(failed, "check_name", "left")
     .select("check_name", "rows_checked", F.coalesce("count", F.lit(0).cast("long")).alias("rows_failed"))
     .write.parquet(f"{out}/check_counts"))
    return quarantine.select("table_name", "record_id", "failed_checks")
