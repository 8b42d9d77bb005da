"""End-to-end refresh jobs: build and write each layer, gate it, and report what was written.

Each job writes every table whole (overwrite) with its declared layout and
returns one row per table written, in run order. Silver tables are written
once and read back for the marts, so each mart's plan starts at a Parquet
scan (lineage is cut at the write; a lost executor recomputes from the
written files, not from bronze). A failed gate raises `GateFailed` and
nothing after it is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import DEFAULT_AS_OF
from storelens.operators import churn, enterprise, forecast, gold, quality
from storelens.operators import features as feat
from storelens.plans.tables import Sources
from storelens.session import new_run_folder
from storelens.sources.schemas import BRONZE, STREAM_TABLES
from storelens.sources.sinks import exists, read_table, write_table


class GateFailed(RuntimeError):
    """A refresh gate did not pass; `written` lists the tables written before it."""

    def __init__(self, gate: str, written: list[tuple[str, int]]):
        super().__init__(f"gate {gate} failed; tables written before it: {[n for n, _ in written]}")
        self.gate = gate
        self.written = written


class _Run:
    def __init__(self, spark: SparkSession, out: str | None, job: str, stamp_column: str | None = None):
        self.spark = spark
        self.out = (out or new_run_folder(spark, job)).rstrip("/")
        self.written: list[tuple[str, int]] = []
        self.stamp_column = stamp_column
        self.stamp = dt.datetime.now(dt.timezone.utc)

    def write(self, name: str, df: DataFrame, partition_by=(), cluster_by=(), stamp: str | None = None) -> DataFrame:
        """Write one table; `stamp` (or the run's stamp column) records the run time as an audit column."""
        for column in {c for c in (self.stamp_column, stamp) if c}:
            df = df.withColumn(column, F.lit(self.stamp).cast("timestamp"))
        n = write_table(df, f"{self.out}/{name}", partition_by, cluster_by)
        self.written.append((name, n))
        return read_table(self.spark, f"{self.out}/{name}", df.schema)

    def gate(self, name: str, check: DataFrame) -> None:
        if not check.first()["passed"]:
            raise GateFailed(name, list(self.written))

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(self.written, "table_name string, row_count bigint")


def refresh_advanced(spark: SparkSession, root: str, out: str | None = None,
                     as_of: dt.date | str = DEFAULT_AS_OF, src: Sources | None = None) -> DataFrame:
    """Bronze gate, six silver tables, silver gate, seven gold marts, gold gate; `src` stands in for the tables in `root`."""
    src = src or Sources(spark, root, as_of)
    run = _Run(spark, out, "refresh_advanced", "silver_processed_timestamp")
    run.gate("bronze_gate", quality.bronze_gate(src.sales, src.sales_events))
    unified = run.write("sales_unified_clean", src.sales_unified_clean, ["sales_date"],
                        ["store_id", "product_id", "customer_id"])
    positions = run.write("latest_inventory_position", src.latest_inventory_position, (), ["store_id", "product_id"])
    returns = run.write("returns_events_clean", src.returns_events_clean, ["return_date"],
                        ["store_id", "product_id", "customer_id"])
    behavior = run.write("customer_behavior_summary", src.customer_behavior_summary, (), ["customer_id"])
    promotions = run.write("promotion_events_clean", src.promotion_events_clean, ["start_date"],
                           ["campaign_id", "product_id", "region"])
    movements = run.write("warehouse_movement_summary", src.warehouse_movement_summary, ["movement_date"],
                          ["warehouse_id", "destination_store_id", "product_id"])
    run.gate("silver_gate", quality.silver_gate(unified))
    run.stamp_column = "gold_processed_timestamp"
    drop = "silver_processed_timestamp"
    unified, positions, returns, behavior, promotions, movements = (
        t.drop(drop) for t in (unified, positions, returns, behavior, promotions, movements))
    c360 = run.write("customer_360", gold.customer_360(src.customers, unified, returns, behavior, as_of), (),
                     ["customer_id", "churn_risk_segment"])
    stores = run.write("store_performance", gold.store_performance(src.stores, unified, returns, positions), (),
                       ["region", "store_id"])
    inv = run.write("inventory_optimization", gold.inventory_optimization(positions, unified, as_of), (),
                    ["risk_level", "store_id", "product_id"])
    run.write("returns_analytics", gold.returns_analytics(returns), ["return_date"],
              ["region", "category", "return_reason"])
    run.write("promotion_effectiveness", gold.promotion_effectiveness(promotions, unified), (),
              ["campaign_id", "region", "category"])
    run.write("supply_chain_kpi", gold.supply_chain_kpi(movements), ["movement_date"],
              ["warehouse_id", "destination_region", "shipment_status"])
    run.write("realtime_executive_kpi", gold.realtime_executive_kpi(unified), ["sales_date"],
              ["region", "source_system"])
    run.gate("gold_gate", quality.gold_gate(c360, stores, inv))
    return run.report()


def refresh_enterprise(spark: SparkSession, root: str, out: str | None = None,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """enterprise_sales_clean, four KPI marts and three feature tables."""
    src = Sources(spark, root, as_of)
    run = _Run(spark, out, "refresh_enterprise")
    esc = run.write("enterprise_sales_clean", src.enterprise_sales_clean, ["sales_date"],
                    ["store_id", "product_id", "customer_id"])
    run.write("executive_sales_kpi", enterprise.executive_sales_kpi(esc))
    run.write("customer_kpi", enterprise.customer_kpi(esc, as_of))
    run.write("inventory_health_kpi", enterprise.inventory_health_kpi(src.inventory, src.products, src.stores))
    run.write("product_performance_kpi", enterprise.product_performance_kpi(esc))
    run.write("demand_features", enterprise.demand_features(esc))
    run.write("churn_features", enterprise.churn_features(esc, as_of))
    run.write("recommendation_features", enterprise.recommendation_features(esc))
    return run.report()


def refresh_basic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicated basic sales and the daily store KPI table; rerunning on the same input gives the same tables."""
    src = Sources(spark, root)
    run = _Run(spark, out, "refresh_basic")
    dedup = run.write("sales_clean_dedup", src.sales_clean_dedup, ["transaction_date"], ["store_id", "product_id"])
    run.write("daily_store_kpi", enterprise.daily_store_kpi(dedup))
    return run.report()


def refresh_daily_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The undeduplicated basic flow: clean sales (partitioned by transaction date) and the daily sales KPI."""
    src = Sources(spark, root)
    run = _Run(spark, out, "refresh_daily_sales")
    clean = src.sales_clean.withColumn("transaction_date", F.to_date("transaction_ts"))
    written = run.write("sales_clean", clean, ["transaction_date"], ["store_id", "product_id"])
    run.write("daily_sales_kpi", enterprise.daily_sales_kpi(written.drop("transaction_date")))
    return run.report()


def churn_model_refresh(spark: SparkSession, root: str, out: str | None = None,
                        as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Training data, both churn models (saved), their evaluation and explanation, and retention scores."""
    src = Sources(spark, root, as_of, write_silver=True)
    run = _Run(spark, out, "churn_model_refresh")
    train = run.write("churn_training_data", feat.churn_training_data(src.sales_unified_clean,
                                                                      src.returns_events_clean), (), ["churn_label"],
                      stamp="training_data_created_at").drop("training_data_created_at")
    model, scored = churn.train_and_score(train, churn.POINT_IN_TIME_FEATURES)
    model.write().overwrite().save(f"{run.out}/models/customer_churn_model")
    scored = run.write("train_churn_model", scored)
    run.write("evaluate_churn_model", churn.evaluate_churn_model(scored), stamp="evaluation_timestamp")
    run.write("churn_confusion_matrix", churn.churn_confusion_matrix(scored))
    run.write("churn_roc_curve", churn.churn_roc_curve(scored))
    run.write("churn_global_explain", churn.churn_global_explain(model, train, churn.POINT_IN_TIME_FEATURES))
    features = run.write("churn_features", enterprise.churn_features(src.enterprise_sales_clean, as_of))
    basic = churn.fit_churn_model(features, churn.BASIC_FEATURES)
    basic.write().overwrite().save(f"{run.out}/models/customer_churn_model_basic")
    run.write("train_basic_churn_model",
              churn.churn_probability(basic, features, churn.BASIC_FEATURES)
              .select("customer_id", "churn_label", "churn_probability"))
    profiles = gold.customer_360(src.customers, src.sales_unified_clean, src.returns_events_clean,
                                 src.customer_behavior_summary, as_of)
    run.write("churn_retention_actions", churn.churn_retention_actions(basic, profiles),
              stamp="output_refresh_timestamp")
    return run.report()


def demand_forecast_refresh(spark: SparkSession, root: str, out: str | None = None, holidays=None) -> DataFrame:
    """Dense series, per-product models (stored), 14-day forecasts, the stock-risk dashboard and its checks."""
    src = Sources(spark, root)
    run = _Run(spark, out, "demand_forecast_refresh")
    series = run.write("demand_training_data", feat.demand_training_data(src.sales_unified_clean), ["sales_date"],
                       ["product_id"])
    models = run.write("demand_models", forecast.train_demand_model(series, holidays))
    run.written.pop()
    run.written.append(("train_demand_model", models.count()))
    run.write("evaluate_demand_model", forecast.evaluate_demand_model(models))
    forecasts = run.write("forecast_demand", forecast.forecast_demand(models, holidays=holidays),
                          stamp="prediction_timestamp")
    forecasts = forecasts.drop("prediction_timestamp")
    last = series.agg(F.max("sales_date")).first()[0]
    dashboard = run.write("demand_forecast_dashboard",
                          forecast.demand_forecast_dashboard(forecasts, src.products, src.latest_inventory_position,
                                                             last), (), ["category", "product_id"],
                          stamp="dashboard_refresh_timestamp").drop("dashboard_refresh_timestamp")
    run.write("forecast_category_summary", forecast.forecast_category_summary(dashboard))
    run.write("forecast_completeness", quality.forecast_completeness(dashboard))
    return run.report()


# Instants in the CSV feeds: ISO 8601 with microseconds and an offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV dialect of the feeds: one header row, values kept verbatim (surrounding spaces are data), one record
# per line (so large files split across tasks), an empty field is NULL.
CSV_OPTIONS = {"header": "true", "timestampFormat": CSV_TIMESTAMP_FORMAT, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def refresh_forecast_7_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The legacy 7-day forecast: sparse demand features, summed per product and day and zero-filled,
    one model per product, 7 daily forecasts at 80%, written with a prediction timestamp."""
    src = Sources(spark, root)
    run = _Run(spark, out, "refresh_forecast_7_day")
    features = run.write("demand_features", enterprise.demand_features(src.enterprise_sales_clean))
    models = forecast.train_demand_model(forecast.sparse_to_dense(features))
    forecasts = forecast.forecast_demand(models, horizon=7, confidence=0.80).select(
        "product_id", "forecast_timestamp", "forecast_value", "prediction_interval_lower_bound",
        "prediction_interval_upper_bound", "confidence_level")
    run.write("forecast_demand_7_day", forecasts, stamp="prediction_timestamp")
    return run.report()


def load_bronze_csv(spark: SparkSession, csv_root: str, out: str, tables: list[str],
                    multiline: bool = False) -> DataFrame:
    """Load `<csv_root>/<table>.csv` (one header row, fixed schema) into `<out>/<table>`, replacing it.

    Each file is parsed in full (FAILFAST) before its table is touched, so a
    malformed file fails that table's load and leaves the old table whole.
    Stream-fed bronze tables are created empty only where absent. With the
    default `multiline=False` each file is split across tasks; a quoted line
    break then fails the load (FAILFAST) rather than loading a wrong row, and
    `multiline=True` reads such files whole, one task per file.
    """
    loaded = []
    for table in tables:
        df = (spark.read.schema(BRONZE[table]).options(**CSV_OPTIONS).option("mode", "FAILFAST")
              .option("multiLine", str(multiline).lower()).csv(f"{csv_root}/{table}.csv"))
        df.write.format("noop").mode("overwrite").save()
        df.write.mode("overwrite").parquet(f"{out}/{table}")
        loaded.append((table, spark.read.parquet(f"{out}/{table}").count()))
    for table in sorted(STREAM_TABLES):
        if not exists(spark, f"{out}/{table}"):
            spark.createDataFrame([], BRONZE[table]).write.mode("ignore").parquet(f"{out}/{table}")
    return spark.createDataFrame(loaded, "table_name string, rows_loaded bigint")



