"""Bronze sources of one folder and the silver frames derived from them.

`Sources` reads each bronze table with its fixed schema on first use and
builds the silver layer lazily, so one plan can share a silver frame between
several marts. Nothing here triggers a job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storelens import DEFAULT_AS_OF
from storelens.operators import silver
from storelens.session import apply_required_conf
from storelens.sources import messages as msg
from storelens.sources.bronze import read_bronze
from storelens.sources.schemas import BASIC_SALES
from storelens.sources.sinks import materialize


class Sources:
    """Bronze tables of folder `root` and the silver frames built over them."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                 write_silver: bool = False):
        """`write_silver`: write each silver frame once to the shared folder and read it back, for plans
        that use one silver frame in several marts (otherwise each use recomputes it)."""
        apply_required_conf(spark)
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.write_silver = write_silver
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def _silver(self, name: str, build) -> DataFrame:
        if self.write_silver:
            return self._once(name, lambda: materialize(build(), f"silver_{name}"))
        return self._once(name, build)

    def bronze(self, name: str) -> DataFrame:
        return self._once(f"bronze:{name}", lambda: read_bronze(self.spark, self.root, name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Count `rows` as part of bronze table `name` from here on; warehouse events have no other rows."""
        if name == "warehouse_events_raw":
            self._memo["warehouse"] = rows
        else:
            self._memo[f"bronze:{name}"] = self.bronze(name).unionByName(rows)

    # Bronze tables.
    @property
    def stores(self) -> DataFrame:
        return self.bronze("stores_raw")

    @property
    def products(self) -> DataFrame:
        return self.bronze("products_raw")

    @property
    def customers(self) -> DataFrame:
        return self.bronze("customers_raw")

    @property
    def sales(self) -> DataFrame:
        return self.bronze("sales_raw_enterprise")

    @property
    def returns(self) -> DataFrame:
        return self.bronze("returns_raw")

    @property
    def inventory(self) -> DataFrame:
        return self.bronze("inventory_raw_enterprise")

    @property
    def sales_events(self) -> DataFrame:
        return self.bronze("sales_events_raw")

    @property
    def inventory_events(self) -> DataFrame:
        return self.bronze("inventory_events_raw")

    @property
    def return_events(self) -> DataFrame:
        return self.bronze("return_events_raw")

    @property
    def promotion_events(self) -> DataFrame:
        return self.bronze("promotion_events_raw")

    @property
    def customer_events(self) -> DataFrame:
        return self.bronze("customer_events_raw")

    @property
    def messages(self) -> DataFrame:
        return self.bronze("retail_messages")

    # Message-derived feeds.
    @property
    def classified_events(self) -> DataFrame:
        """Every retail-events message with its routing outcome."""
        return self._once("classified", lambda: msg.classify_events(self.messages))

    @property
    def warehouse_events(self) -> DataFrame:
        """Warehouse events the router accepts, typed as their bronze table."""
        return self._once("warehouse", lambda: msg.routed_events(
            msg.classify_events(self.messages, kinds=["WAREHOUSE"]), "WAREHOUSE"))

    @property
    def basic_sales(self) -> DataFrame:
        """The denormalized sales feed: basic-sales messages that convert to its schema."""
        def build():
            accepted, _ = msg.accepted_sales(self.messages, "basic-sales", [(f.name, f.dataType) for f in BASIC_SALES])
            return accepted.drop("message_id")
        return self._once("basic_sales", build)

    # Silver.
    @property
    def enterprise_sales_clean(self) -> DataFrame:
        return self._silver("esc", lambda: silver.enterprise_sales_clean(
            self.sales, self.customers, self.products, self.stores, self.returns))

    @property
    def sales_unified_clean(self) -> DataFrame:
        return self._silver("unified", lambda: silver.sales_unified_clean(
            self.sales, self.sales_events, self.customers, self.products, self.stores))

    @property
    def latest_inventory_position(self) -> DataFrame:
        return self._silver("positions", lambda: silver.latest_inventory_position(
            self.inventory, self.inventory_events, self.products, self.stores))

    @property
    def returns_events_clean(self) -> DataFrame:
        return self._silver("returns_clean", lambda: silver.returns_events_clean(
            self.return_events, self.customers, self.products, self.stores))

    @property
    def customer_behavior_summary(self) -> DataFrame:
        return self._silver("behavior", lambda: silver.customer_behavior_summary(self.customer_events,
                                                                             self.customers))

    @property
    def promotion_events_clean(self) -> DataFrame:
        return self._silver("promotions", lambda: silver.promotion_events_clean(self.promotion_events, self.as_of))

    @property
    def warehouse_movement_summary(self) -> DataFrame:
        return self._silver("movements", lambda: silver.warehouse_movement_summary(
            self.warehouse_events, self.products, self.stores))

    @property
    def sales_clean(self) -> DataFrame:
        return self._once("sales_clean", lambda: silver.sales_clean(self.basic_sales))

    @property
    def sales_clean_dedup(self) -> DataFrame:
        return self._once("sales_clean_dedup", lambda: silver.sales_clean_dedup(self.basic_sales))
