"""The nine aggregate marts and the ranked questions asked of them.

All marts recompute from the gold tables. Aggregates combine partially on
the map side, so a customer, product or region holding a large share of
the rows costs one partial row per task. Distinct counts are shuffled on
(group, value) first, which spreads even a five-region grouping. Money
sums are exact decimals rounded half up (see ``tillwise.functions.numeric``).
Revenue counts every order status and refunds every return status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import mean_r, money_sum, ratio_half_up, round_half_up, sum_r
from tillwise.operators.dimensional import calendar_attributes, with_customer
from tillwise.operators.stats import approx_percentile, discrete_percentile, top_n, with_position
from tillwise.sources.tables import materialize

MONTH_GRAIN = ["year", "month", "month_name", "region"]


def with_calendar(sales: DataFrame) -> DataFrame:
    """Calendar attributes of the order date, as the date dimension defines them."""
    attrs = calendar_attributes(F.col("order_date_key"))
    return sales.withColumns({k: attrs[k] for k in ("year", "month", "month_name")})


def mv_revenue_by_region(sales: DataFrame, customers: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Monthly orders, sales, profit, units and customers per customer region (natural keys).

    The calendar spans every order date by construction, so its attributes
    are derived from the order date itself rather than joined.
    """
    joined = with_calendar(with_customer(sales, customers, ["region"]))
    return joined.groupBy(*MONTH_GRAIN).agg(
        F.count_distinct("order_id").alias("order_count"),
        sum_r("sales").alias("total_sales"),
        sum_r("profit").alias("total_profit"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def mv_monthly_revenue_by_region(sales: DataFrame, customers: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Monthly revenue per customer region on surrogate keys; average value is per line."""
    joined = with_calendar(with_customer(sales, customers, ["region"]))
    return joined.groupBy(*MONTH_GRAIN).agg(
        F.count_distinct("order_id").alias("order_count"),
        sum_r("sales").alias("total_revenue"),
        sum_r("profit").alias("total_profit"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("customer_id").alias("unique_customers"),
        mean_r("sales").alias("avg_order_value"),
    )


def mv_segment_profitability(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, profit, margin and average discount per segment and region."""
    agg = (
        with_customer(sales, customers, ["segment", "region"])
        .groupBy("segment", "region")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            money_sum("sales").alias("_sales"),
            money_sum("profit").alias("_profit"),
            mean_r("discount", 4).alias("avg_discount"),
        )
    )
    return agg.select(
        "segment",
        "region",
        "order_count",
        "customer_count",
        round_half_up(F.col("_sales"), 2).alias("total_revenue"),
        round_half_up(F.col("_profit"), 2).alias("total_profit"),
        ratio_half_up(F.col("_profit"), F.col("_sales"), 2, scale=100).alias("profit_margin_pct"),
        "avg_discount",
    )


def mv_return_rate_by_vendor(sales: DataFrame, returns: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor with sales: orders, sales, returned orders, refunds and return rate."""
    v = vendors.select("vendor_id", "vendor_name")
    sold = (
        sales.select("vendor_id", "order_id", "sales")
        .join(v, "vendor_id")
        .groupBy("vendor_id", "vendor_name")
        .agg(F.count_distinct("order_id").alias("total_orders"), sum_r("sales").alias("total_sales"))
    )
    returned = (
        returns.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(F.count_distinct("order_id").alias("_returned"), sum_r("refund_amount").alias("_refunded"))
    )
    joined = sold.join(returned, "vendor_id", "left")
    count = F.coalesce(F.col("_returned"), F.lit(0)).cast("long")
    return joined.select(
        "vendor_id",
        "vendor_name",
        "total_orders",
        "total_sales",
        count.alias("return_order_count"),
        F.coalesce(F.col("_refunded"), F.lit(0.0)).alias("total_refunded"),
        ratio_half_up(count, F.col("total_orders"), 2, scale=100).alias("return_rate_pct"),
    )


def product_region_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per (product_id, product_name, brand, region), joined on natural keys."""
    p = products.select("product_id", "product_name", "brand")
    return (
        with_customer(sales, customers, ["region"])
        .select("product_id", "region", "order_id", "sales", "quantity", "profit")
        .join(p, "product_id")
        .groupBy("product_id", "product_name", "brand", "region")
        .agg(
            sum_r("sales").alias("total_sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            F.count_distinct("order_id").alias("order_count"),
            sum_r("profit").alias("total_profit"),
        )
    )


def _flag_slow(per_product: DataFrame, thresholds: DataFrame) -> DataFrame:
    return per_product.join(F.broadcast(thresholds), "region", "left").select(
        "product_id",
        "product_name",
        "brand",
        "region",
        "total_sales",
        "total_quantity",
        "order_count",
        "total_profit",
        F.coalesce(F.col("total_quantity") <= F.col("_p25"), F.lit(False)).alias("is_slow_moving"),
    )


def flag_slow_moving(per_product: DataFrame) -> DataFrame:
    """Flag product sales whose units are at or below their region's exact 25th percentile.

    The sales are written once, as the percentile reads them several times.
    """
    per_product = materialize(per_product, "product_sales")
    p25 = discrete_percentile(per_product, "total_quantity", 0.25, by=["region"], out="_p25")
    return _flag_slow(per_product, p25)


def mv_slow_moving_products(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Product sales per region, flagging units at or below the region's exact 25th percentile."""
    return flag_slow_moving(product_region_sales(sales, products, customers))


def slow_moving_products_approx(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """As ``mv_slow_moving_products`` with a one-pass approximate regional quantile."""
    per_product = materialize(product_region_sales(sales, products, customers), "product_sales")
    p25 = approx_percentile(per_product, "total_quantity", 0.25, by=["region"], out="_p25")
    return _flag_slow(per_product, p25)


def return_history(returns: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with returns: counts, values, reasons, approvals and dates."""
    agg = (
        with_customer(returns, customers, ["customer_id", "customer_name", "segment", "region"])
        .groupBy("customer_id", "customer_name", "segment", "region")
        .agg(
            F.count(F.lit(1)).alias("total_returns"),
            sum_r("refund_amount").alias("total_refund_value"),
            mean_r("refund_amount").alias("avg_refund_per_return"),
            F.count_distinct("return_reason").alias("distinct_reason_count"),
            F.array_join(F.array_sort(F.collect_set("return_reason")), ", ").alias("return_reasons"),
            F.count_if(F.col("return_status") == "Approved").alias("approved_count"),
            F.min("return_date").alias("first_return_date"),
            F.max("return_date").alias("last_return_date"),
        )
    )
    return agg.withColumn(
        "approval_rate_pct", ratio_half_up(F.col("approved_count"), F.col("total_returns"), 2, scale=100)
    )


def mv_customer_return_history(returns: DataFrame, customers: DataFrame) -> DataFrame:
    return return_history(returns, customers).select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        "total_returns",
        "total_refund_value",
        "avg_refund_per_return",
        "distinct_reason_count",
        "return_reasons",
        "approved_count",
        "approval_rate_pct",
        "first_return_date",
        "last_return_date",
    )


def mv_return_reason_analysis(returns: DataFrame, customers: DataFrame) -> DataFrame:
    """Returns per reason and customer region: counts, refunds, customers and outcomes."""
    return (
        with_customer(returns, customers, ["region"])
        .groupBy("return_reason", "region")
        .agg(
            F.count(F.lit(1)).alias("return_count"),
            sum_r("refund_amount").alias("total_refunded"),
            mean_r("refund_amount").alias("avg_refund"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_if(F.col("return_status") == "Approved").alias("approved_count"),
            F.count_if(F.col("return_status") == "Rejected").alias("rejected_count"),
        )
    )


def _offers(sales: DataFrame, customers: DataFrame, products: DataFrame, vendors: DataFrame) -> DataFrame:
    """Sales lines with the names of their vendor and product."""
    v = vendors.select("vendor_sk", F.col("vendor_id").alias("_vid"), "vendor_name")
    p = products.select("product_sk", F.col("product_id").alias("_pid"), "product_name", "brand")
    return (
        with_customer(sales, customers, ["region"])
        .select("order_id", "region", "product_sk", "vendor_sk", "sales", "quantity", "profit")
        .join(v, "vendor_sk")
        .join(p, "product_sk")
        .withColumnsRenamed({"_vid": "vendor_id", "_pid": "product_id"})
    )


def vendor_product_returns(sales: DataFrame, bridge: DataFrame, customers: DataFrame, products: DataFrame, vendors: DataFrame) -> DataFrame:
    """Refund shares with the vendor and the product whose sale they take back."""
    keys = _offers(sales, customers, products, vendors).select("order_id", "product_sk", "vendor_id", "product_id").distinct()
    return bridge.select("order_id", "product_sk", "allocated_refund").join(keys, ["order_id", "product_sk"])


def mv_vendor_product_performance(
    sales: DataFrame, bridge: DataFrame, customers: DataFrame, products: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Sales per vendor, product and region, with returns per vendor and product.

    Return figures are computed at vendor × product grain and repeat on
    every region row of that pair.
    """
    joined = _offers(sales, customers, products, vendors)
    perf = joined.groupBy("vendor_id", "vendor_name", "product_id", "product_name", "brand", "region").agg(
        F.count_distinct("order_id").alias("order_count"),
        sum_r("sales").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        sum_r("profit").alias("total_profit"),
    )
    returned = (
        vendor_product_returns(sales, bridge, customers, products, vendors)
        .groupBy("vendor_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_returns"), sum_r("allocated_refund").alias("_refund"))
    )
    return perf.join(returned, ["vendor_id", "product_id"], "left").select(
        "vendor_id",
        "vendor_name",
        "product_id",
        "product_name",
        "brand",
        "region",
        "order_count",
        "total_sales",
        "total_quantity",
        "total_profit",
        F.coalesce(F.col("_returns"), F.lit(0)).cast("long").alias("return_count"),
        F.coalesce(F.col("_refund"), F.lit(0.0)).alias("total_allocated_refund"),
    )


def line_returns(bridge: DataFrame, sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Refund shares with the product they are for and the customer region."""
    line_regions = with_customer(sales, customers, ["region"]).select("order_id", "product_sk", "region").distinct()
    p = products.select("product_sk", "product_id", "product_name", "brand")
    return (
        bridge.select("order_id", "product_sk", "allocated_refund", "allocation_weight")
        .join(line_regions, ["order_id", "product_sk"])
        .join(p, "product_sk")
    )


def mv_product_return_impact(bridge: DataFrame, sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Allocated return cost per product and customer region."""
    return line_returns(bridge, sales, customers, products).groupBy("product_id", "product_name", "brand", "region").agg(
        F.count(F.lit(1)).alias("return_line_count"),
        sum_r("allocated_refund").alias("total_return_cost"),
        mean_r("allocated_refund").alias("avg_return_cost"),
        sum_r("allocation_weight", 4).alias("total_allocation_weight"),
    )


# Ranked questions over the gold tables and marts.


def revenue_by_region(sales: DataFrame, customers: DataFrame, dates: DataFrame | None = None, year: int | None = None) -> DataFrame:
    """Total sales per customer region, largest first; optionally within one order year."""
    joined = with_customer(sales, customers, ["region"])
    if year is not None:
        joined = with_calendar(joined).where(F.col("year") == F.lit(year))
    per_region = joined.groupBy("region").agg(sum_r("sales").alias("total_sales"))
    # Regions are validated against five labels, so this ranking window is tiny.
    return per_region.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("total_sales"), F.asc("region"))).cast("int")
    )


def top_customers_by_spend(sales: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total sales."""
    per_customer = (
        with_customer(sales, customers, ["customer_id", "customer_name", "region"])
        .groupBy("customer_id", "customer_name", "region")
        .agg(money_sum("sales").alias("_total"))
    )
    best = top_n(per_customer, [F.desc("_total"), F.asc("customer_id")], n)
    return best.select(
        "customer_id", "customer_name", "region", round_half_up(F.col("_total"), 2).alias("total_sales"), "position"
    )


def top_products_in_region(
    sales: DataFrame, customers: DataFrame, products: DataFrame, region: str = "West", n: int = 5
) -> DataFrame:
    """The ``n`` best-selling products by revenue among customers of one region."""
    p = products.select("product_sk", F.col("product_id").alias("_pid"), "product_name")
    per_product = (
        with_customer(sales, customers, ["region"])
        .where(F.col("region") == F.lit(region))
        .select("product_sk", "sales")
        .join(p, "product_sk")
        .groupBy("_pid")
        .agg(F.min("product_name").alias("product_name"), money_sum("sales").alias("_total"))
        .withColumnRenamed("_pid", "product_id")
    )
    best = top_n(per_product, [F.desc("_total"), F.asc("product_id")], n)
    return best.select("product_id", "product_name", round_half_up(F.col("_total"), 2).alias("total_sales"), "position")


def top_refund_customers(returns: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (customer name, region) groups with the largest total refunds."""
    per_name = (
        with_customer(returns, customers, ["customer_name", "region"])
        .groupBy("customer_name", "region")
        .agg(money_sum("refund_amount").alias("_total"))
    )
    best = top_n(per_name, [F.desc("_total"), F.asc("customer_name"), F.asc("region")], n)
    return best.select("customer_name", "region", round_half_up(F.col("_total"), 2).alias("total_refund"), "position")


def vendor_return_ranking(vendor_rates: DataFrame) -> DataFrame:
    """Vendors ranked by the share of their orders that were returned."""
    # The vendor list is a small reference table, so one ranking window suffices.
    order = Window.orderBy(F.desc("return_rate_pct"), F.asc("vendor_name"), F.asc("vendor_id"))
    ranked = vendor_rates.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.select("vendor_id", "vendor_name", "total_orders", "return_order_count", "return_rate_pct", "position")


def top_return_cost_products(bridge: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names carrying the most allocated refund."""
    p = products.select("product_sk", "product_name")
    per_name = (
        bridge.select("product_sk", "allocated_refund")
        .join(p, "product_sk")
        .groupBy("product_name")
        .agg(money_sum("allocated_refund").alias("_total"))
    )
    best = top_n(per_name, [F.desc_nulls_last("_total"), F.asc("product_name")], n)
    return best.select("product_name", round_half_up(F.col("_total"), 2).alias("total_return_cost"), "position")


def slow_movers(slow_moving: DataFrame) -> DataFrame:
    """Slow-moving product-region rows, fewest units first."""
    flagged = slow_moving.where(F.col("is_slow_moving")).select(
        "product_id", "product_name", "brand", "region", "total_quantity", "total_sales"
    )
    return with_position(
        flagged,
        [F.asc("total_quantity"), F.asc("product_id"), F.asc("region"), F.asc("product_name"), F.asc("brand")],
    )


def sales_by_ship_mode(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders, lines, revenue and the share of orders returned per order month and ship mode.

    Every order status counts; an order is returned when any return names
    it. Returned order ids are reduced to a distinct set before they meet
    the sales lines, and the flag is counted per distinct order.
    """
    returned = returns.select("order_id").distinct().withColumn("_returned", F.lit(True))
    flagged = with_calendar(sales).join(returned, "order_id", "left")
    agg = flagged.groupBy("year", "month", "ship_mode").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        sum_r("sales").alias("total_revenue"),
        F.count_distinct(F.when(F.col("_returned"), F.col("order_id"))).alias("returned_order_count"),
    )
    return agg.withColumn(
        "return_rate_pct", ratio_half_up(F.col("returned_order_count"), F.col("order_count"), 2, scale=100)
    )

