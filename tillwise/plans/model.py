"""The retail model over one folder of raw tables, built lazily.

``RetailModel`` wires the operators together: raw tables → flagged and clean
silver frames → dimensions, facts and bridge → marts. Each property is a
lazy DataFrame built once per model, so a job that needs several layers
shares one plan per table instead of rebuilding it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import dimensional as dm
from tillwise.operators import entities as en
from tillwise.operators import marts as mv
from tillwise.operators import quality as dq
from tillwise.operators import scoring as fr
from tillwise.sources.tables import read_stored, read_table
from tillwise.streaming.silver import read_clean


class RetailModel:
    """Every layer of the retail model, computed from raw tables under ``base``.

    ``raw`` overrides individual raw tables (for example frames read as a
    stream or landed from files). ``buckets`` is the salt count for lookups
    on keys that may be hot. ``silver`` names the folder of stored clean
    tables, and ``clean`` gives clean tables by entity.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str | None,
        raw: dict[str, DataFrame] | None = None,
        buckets: int = dm.HOT_KEY_BUCKETS,
        silver: str | None = None,
        clean: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.base = base
        self._raw = dict(raw or {})
        self.buckets = buckets
        self.silver = silver
        self._clean = dict(clean or {})

    def preload(self, layer: str, names: tuple[str, ...]) -> "RetailModel":
        """Use the tables ``names`` as written under ``layer`` instead of recomputing them."""
        for name in names:
            table = read_stored(self.spark, layer, name)
            self.__dict__[name] = dm.growing(table) if name in ("dim_customers", "dim_products") else table
        return self

    # Silver

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.base, table)
        return self._raw[table]

    def flagged(self, entity: str) -> DataFrame:
        recipe = en.BY_NAME[entity]
        return en.flagged(self.raw(recipe.raw_table), recipe)

    def clean(self, entity: str) -> DataFrame:
        if entity in self._clean:
            return self._clean[entity]
        recipe = en.BY_NAME[entity]
        return read_clean(self.spark, self.silver, recipe) if self.silver else en.clean(self.raw(recipe.raw_table), recipe)

    def rejected_records(self) -> DataFrame:
        parts = [dq.quarantine(self.flagged(r.entity), r) for r in en.ENTITIES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def entity_counts(self) -> DataFrame:
        parts = [dq.entity_counts(self.flagged(r.entity), r) for r in en.ENTITIES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def audit_log(self) -> DataFrame:
        return dq.audit_log(self.entity_counts())

    def expectation_metrics(self) -> DataFrame:
        parts = [dq.expectation_counts(self.flagged(r.entity), r) for r in en.ENTITIES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.drop("ordinal")

    # Gold

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dm.dim_customers(self.clean("customers"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return dm.dim_products(self.clean("products"))

    @cached_property
    def dim_vendors(self) -> DataFrame:
        return dm.dim_vendors(self.clean("vendors"))

    @cached_property
    def dim_dates(self) -> DataFrame:
        orders = self.clean("orders")
        returns = self.clean("returns")
        return dm.dim_dates(F.col("order_purchase_date"), F.col("return_date"), sources=[orders, returns])

    @cached_property
    def fact_sales(self) -> DataFrame:
        return dm.fact_sales(
            self.clean("orders"),
            self.clean("transactions"),
            self.dim_customers,
            self.dim_products,
            self.dim_vendors,
            self.buckets,
        )

    @cached_property
    def fact_returns(self) -> DataFrame:
        return dm.fact_returns(
            self.clean("returns"), self.clean("orders"), self.dim_customers, self.dim_vendors, self.buckets
        )

    @cached_property
    def bridge_return_products(self) -> DataFrame:
        return dm.bridge_return_products(self.fact_returns, self.fact_sales)

    # Marts

    @cached_property
    def mv_revenue_by_region(self) -> DataFrame:
        return mv.mv_revenue_by_region(self.fact_sales, self.dim_customers, self.dim_dates)

    @cached_property
    def mv_return_rate_by_vendor(self) -> DataFrame:
        return mv.mv_return_rate_by_vendor(self.fact_sales, self.fact_returns, self.dim_vendors)

    @cached_property
    def mv_slow_moving_products(self) -> DataFrame:
        return mv.mv_slow_moving_products(self.fact_sales, self.dim_products, self.dim_customers)

    @cached_property
    def mv_monthly_revenue_by_region(self) -> DataFrame:
        return mv.mv_monthly_revenue_by_region(self.fact_sales, self.dim_customers, self.dim_dates)

    @cached_property
    def mv_segment_profitability(self) -> DataFrame:
        return mv.mv_segment_profitability(self.fact_sales, self.dim_customers)

    @cached_property
    def mv_customer_return_history(self) -> DataFrame:
        return mv.mv_customer_return_history(self.fact_returns, self.dim_customers)

    @cached_property
    def mv_return_reason_analysis(self) -> DataFrame:
        return mv.mv_return_reason_analysis(self.fact_returns, self.dim_customers)

    @cached_property
    def mv_vendor_product_performance(self) -> DataFrame:
        return mv.mv_vendor_product_performance(
            self.fact_sales, self.bridge_return_products, self.dim_customers, self.dim_products, self.dim_vendors
        )

    @cached_property
    def mv_product_return_impact(self) -> DataFrame:
        return mv.mv_product_return_impact(
            self.bridge_return_products, self.fact_sales, self.dim_customers, self.dim_products
        )

    # Returns fraud

    @cached_property
    def return_profiles(self) -> DataFrame:
        return fr.return_profiles(self.fact_returns, self.dim_customers)

    @cached_property
    def fraud_thresholds(self) -> DataFrame:
        return fr.quantile_thresholds(self.return_profiles)

    @cached_property
    def return_anomaly_scores(self) -> DataFrame:
        return fr.return_anomaly_scores(self.return_profiles, self.fraud_thresholds)


#: What each mart tells, as stored with its table.
MART_COMMENTS = {
    "mv_revenue_by_region": "Orders, sales, profit, units and customers per month and customer region",
    "mv_return_rate_by_vendor": "Orders, sales, refunds and share of orders returned per vendor",
    "mv_slow_moving_products": "Sales per product and customer region, with a flag for the region's slowest quarter",
    "mv_monthly_revenue_by_region": "Revenue, profit, units and average line value per month and customer region",
    "mv_segment_profitability": "Revenue, profit, margin and average discount per customer segment and region",
    "mv_customer_return_history": "Number, value, reasons and outcomes of returns per customer",
    "mv_return_reason_analysis": "Returns, refunds, customers and outcomes per return reason and customer region",
    "mv_vendor_product_performance": "Sales per vendor, product and region, with returns per vendor and product",
    "mv_product_return_impact": "Refunds allocated to each product per customer region",
}
MART_NAMES = tuple(MART_COMMENTS)
