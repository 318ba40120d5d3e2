"""The star schema: dimensions, the sales and returns facts and the refund bridge.

Surrogate keys depend on content alone: dimensions hash their natural keys,
and facts number their rows within narrow ranges of a hash, so that keys are
unique and the same rows get the same keys in any file layout. Dimension lookups are left joins that keep unmatched fact
rows with a null key. Each lookup reads its dimension once: where one product or
customer holds a large share of the lines, adaptive execution splits them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import money, ratio_half_up

#: Default number of salt buckets for lookups whose key may be hot. With one, adaptive execution
#: splits hot keys; more are for sessions without it, as each bucket needs a copy of the dimension.
HOT_KEY_BUCKETS = 1
#: Lower bits of a fact key, which number the rows of one range of hashes.
ROW_KEY_BITS = 24
#: Customer attributes carried on fact rows from their customer lookup, as ``_cust_<name>``.
CUSTOMER_ATTRS = ("customer_name", "segment", "region")


def with_customer(facts: DataFrame, customers: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Facts inner-joined to ``dim_customers``, adding the customer columns ``cols``.

    ``dim_customers`` has exactly one row per customer, and the fact build
    already looked every row up in it, so when the facts carry the attributes
    from that lookup the join reduces to keeping rows with a customer key: no
    second shuffle of the facts. Otherwise the join is made.
    """
    wanted = [c for c in cols if c != "customer_id"]
    carried = {c: f"_cust_{c}" for c in wanted}
    if set(carried.values()) <= set(facts.columns):
        return facts.where(F.col("customer_sk").isNotNull()).withColumns({c: F.col(v) for c, v in carried.items()})
    dim = customers.select("customer_sk", *wanted)
    return facts.join(dim, "customer_sk")


def public(df: DataFrame) -> DataFrame:
    """Drop internal columns (names starting with '_') before handing a table out."""
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def keep_best(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One surviving row per key: the first by ``order_by``.

    Spark applies the ``row_number() == 1`` filter inside each map task
    before the shuffle (a group limit), so a key with many rows costs one
    row per task downstream.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_surrogate_key(df: DataFrame, name: str, keys: Sequence[str | Column]) -> DataFrame:
    """Add a 64-bit key hashed from ``keys``: stable across runs and partitionings."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.withColumn(name, F.xxhash64(*cols))


def growing(table: DataFrame) -> DataFrame:
    """``table``, to be joined by sorting both sides, as it grows with the data.

    Spark judges from the compressed size of the files whether a table is
    small enough to go whole through the driver to every process. Texts that
    repeat take many times that size there.
    """
    return table.hint("merge")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def date_sk(date: Column) -> Column:
    """Calendar surrogate key: the date written as the number yyyymmdd."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("long")


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Calendar columns of a date, as ``dim_dates`` defines them."""
    dow = F.dayofweek(date)
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "day": F.dayofmonth(date),
        "day_of_week": dow,
        "is_weekend": dow.isin(1, 7),
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    salt_from: Column,
    buckets: int = HOT_KEY_BUCKETS,
) -> DataFrame:
    """Equi-join where a single key may hold a large share of ``left``.

    With one bucket, adaptive execution splits hot keys. It can do so only
    where both sides are shuffled for this join alone, so the rows also meet
    by a hash of their key, which no other step is partitioned by.

    With more, each left row gets a deterministic salt in ``[0, buckets)``
    from ``salt_from`` (so a recomputed task salts identically), and the right
    side is replicated once per salt. A hot key then spreads over
    ``buckets`` tasks instead of one. The right side should be the smaller,
    dimension-like input. It is never broadcast, as it would fill the memory
    of every process.
    """
    right = growing(right)
    if buckets <= 1:
        salt = F.xxhash64(*on)
        return left.withColumn("_salt", salt).join(right.withColumn("_salt", salt), [*on, "_salt"], how).drop("_salt")
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(salt_from), F.lit(buckets)).cast("int"))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_left.join(salted_right, [*on, "_salt"], how).drop("_salt")


_CUSTOMER_FIELDS = ("customer_name", "customer_email", "segment", "city", "state", "region")


def current_customers(clean: DataFrame) -> DataFrame:
    """The clean row that counts for each customer_id: latest load first, then a row with an email.

    Remaining ties go to the smallest source file, then the smallest
    (name, email, segment, city, state, region) with nulls first. Chosen by
    an aggregate (min of an ordering struct), which combines partially on
    the map side, so a customer with very many rows is cheap. The rows kept
    so far stand for all rows before them: adding new rows to them and
    choosing again gives the same as choosing among all.
    """
    recency = (-F.unix_micros(F.col("_load_timestamp"))).alias("_recency")
    order = F.struct(recency, F.col("customer_email").isNull().alias("_no_email"), "_source_file", *_CUSTOMER_FIELDS)
    best = clean.groupBy("customer_id").agg(F.min(order).alias("_best"))
    fields = [F.col(f"_best.{c}").alias(c) for c in (*_CUSTOMER_FIELDS, "_source_file")]
    return best.select("customer_id", *fields, F.timestamp_micros(-F.col("_best._recency")).alias("_load_timestamp"))


def dim_customers(clean: DataFrame) -> DataFrame:
    """One row per customer_id, chosen by ``current_customers``."""
    return growing(current_customers(clean).select(F.xxhash64(F.col("customer_id")).alias("customer_sk"), "customer_id", *_CUSTOMER_FIELDS))


def dim_products(clean: DataFrame) -> DataFrame:
    """Every clean product row keyed by its product_id; repeated ids are not merged."""
    rows = clean.select(
        F.xxhash64(F.col("product_id")).alias("product_sk"),
        "product_id",
        "product_name",
        "brand",
        "category",
        "upc",
    )
    return growing(rows)


def dim_vendors(clean: DataFrame) -> DataFrame:
    """Every clean vendor row keyed by its vendor_id; repeated ids are not merged."""
    return clean.select(F.xxhash64(F.col("vendor_id")).alias("vendor_sk"), "vendor_id", "vendor_name")


def dim_dates(*dates: Column, sources: Sequence[DataFrame]) -> DataFrame:
    """Whole calendar years covering every date in ``sources``, one row per day.

    ``dates[i]`` is a timestamp column of ``sources[i]``. The calendar is
    bounded (at most 366 rows a year), so it is safe to broadcast.
    """
    spans = None
    for ts, src in zip(dates, sources, strict=True):
        d = src.select(utc_date(ts).alias("d"))
        spans = d if spans is None else spans.unionByName(d)
    bounds = spans.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("date_key")
    )
    attrs = calendar_attributes(F.col("date_key"))
    return days.select(date_sk(F.col("date_key")).alias("date_sk"), "date_key", *[v.alias(k) for k, v in attrs.items()])


def with_row_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique 64-bit key that depends on the rows' content only, first in the table.

    A hash of the content gives the upper bits; rows that share them are
    numbered in the order of their content. Repeated rows thus get keys of
    their own. More rows in one range than the lower bits can number raise an
    error. Queries that don't read the key don't pay for the numbering.
    """
    content = [F.col(c) for c in rows.columns]
    share = F.shiftright(F.xxhash64(*content), ROW_KEY_BITS)
    n = F.row_number().over(Window.partitionBy(share).orderBy(F.xxhash64(*content), *content)) - 1
    full = F.raise_error(F.lit(f"too many equal rows for {name}")).cast("long")
    key = F.shiftleft(share, ROW_KEY_BITS) + F.when(n < 1 << ROW_KEY_BITS, n.cast("long")).otherwise(full)
    return rows.select(key.alias(name), "*")


def fact_sales(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    vendors: DataFrame,
    buckets: int = HOT_KEY_BUCKETS,
) -> DataFrame:
    """Order lines joined to their orders, with customer, product, vendor and date keys.

    Customers and vendors are looked up per order, so the lines, which are
    the largest table, are shuffled only for their order and their product.
    A line matching k product or vendor rows appears k times.
    """
    o = orders.select("order_id", "customer_id", "vendor_id", "ship_mode", "order_status", "order_purchase_date")
    li = growing(lines.select("order_id", "product_id", "sales", "quantity", "discount", "profit", "payment_type"))
    cust = customers.select("customer_id", "customer_sk", *[F.col(a).alias(f"_cust_{a}") for a in CUSTOMER_ATTRS])
    known = salted_join(o, cust, ["customer_id"], "left", F.col("order_id"), buckets)
    known = known.join(vendors.select("vendor_id", "vendor_sk"), "vendor_id", "left")
    joined = li.join(known, "order_id")
    keyed = salted_join(joined, products.select("product_id", "product_sk"), ["product_id"], "left", F.col("order_id"), buckets)
    day = utc_date(F.col("order_purchase_date"))
    rows = keyed.select(
        "order_id",
        "customer_sk",
        "customer_id",
        "product_sk",
        "product_id",
        "vendor_sk",
        "vendor_id",
        date_sk(day).alias("order_date_sk"),
        day.alias("order_date_key"),
        "sales",
        "quantity",
        "discount",
        "profit",
        "ship_mode",
        "order_status",
        "order_purchase_date",
        "payment_type",
        *[f"_cust_{a}" for a in CUSTOMER_ATTRS],
    )
    return with_row_key(rows, "sales_sk")


def fact_returns(
    returns: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    vendors: DataFrame,
    buckets: int = HOT_KEY_BUCKETS,
) -> DataFrame:
    """Every clean return, attributed to its order's customer and vendor where known.

    A return matching k orders gives k rows; an orphan gives one row with
    null customer and vendor.
    """
    r = growing(returns.select("order_id", "refund_amount", "return_reason", "return_status", "return_date"))
    joined = r.join(orders.select("order_id", "customer_id", "vendor_id"), "order_id", "left")
    cust = customers.select("customer_id", "customer_sk", *[F.col(a).alias(f"_cust_{a}") for a in CUSTOMER_ATTRS])
    keyed = salted_join(joined, cust, ["customer_id"], "left", F.col("order_id"), buckets)
    keyed = keyed.join(vendors.select("vendor_id", "vendor_sk"), "vendor_id", "left")
    day = utc_date(F.col("return_date"))
    rows = keyed.select(
        "order_id",
        "customer_sk",
        "customer_id",
        "vendor_sk",
        "vendor_id",
        date_sk(day).alias("return_date_sk"),
        day.alias("return_date_key"),
        "refund_amount",
        "return_reason",
        "return_status",
        "return_date",
        *[f"_cust_{a}" for a in CUSTOMER_ATTRS],
    )
    return with_row_key(rows, "return_sk")


def order_lines_with_totals(sales: DataFrame, orders_of_interest: DataFrame | None = None) -> DataFrame:
    """Sales lines with the exact sales total and line count of their order.

    When ``orders_of_interest`` is given, only those orders' lines are kept
    first (a semi join), so totals are computed for returned orders only.
    Totals come from an aggregate that combines on the map side and are
    joined back on order_id, so even an order with a huge number of lines
    never has to fit in one task.
    """
    lines = sales.select("order_id", "product_sk", "product_id", F.col("sales").alias("line_sales"))
    if orders_of_interest is not None:
        lines = lines.join(growing(orders_of_interest.select("order_id").distinct()), "order_id", "left_semi")
    totals = lines.groupBy("order_id").agg(
        F.sum(money("line_sales")).alias("_total"), F.count(F.lit(1)).alias("_lines")
    )
    return lines.join(totals, "order_id")


def bridge_return_products(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Spread each return's refund over its order's lines in proportion to line sales.

    Weights and shares are rounded separately and never corrected to add up,
    and are null when the order totals zero.
    """
    lines = order_lines_with_totals(sales, returns)
    r = returns.select(
        "order_id", "return_date_sk", "return_date_key", "return_reason", "return_status", "refund_amount"
    )
    pairs = r.join(lines, "order_id", "inner")
    total = F.col("_total")
    return pairs.select(
        "order_id",
        "product_sk",
        "product_id",
        "return_date_sk",
        "return_date_key",
        "return_reason",
        "return_status",
        "refund_amount",
        "line_sales",
        total.cast("double").alias("total_order_sales"),
        ratio_half_up(money("line_sales"), total, 4).alias("allocation_weight"),
        ratio_half_up(money("refund_amount") * money("line_sales"), total, 2).alias("allocated_refund"),
    )


def return_allocation_check(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Per return, the allocated shares added back up and the rounding gap.

    Only returns whose order has sales lines with a non-zero total appear.
    """
    lines = order_lines_with_totals(sales, returns).where(F.col("_total") != 0)
    r = returns.select("return_sk", "order_id", "refund_amount")
    share = ratio_half_up(money("refund_amount") * money("line_sales"), F.col("_total"), 2)
    per_return = (
        r.join(lines, "order_id", "inner")
        .groupBy("return_sk", "order_id", "refund_amount")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(money(share)).alias("_allocated"))
    )
    return per_return.select(
        "order_id",
        "refund_amount",
        "line_count",
        F.col("_allocated").cast("double").alias("allocated_total"),
        F.round(money("refund_amount") - F.col("_allocated"), 2).cast("double").alias("gap"),
    )


def sales_star(sales: DataFrame, customers: DataFrame, products: DataFrame, vendors: DataFrame, dates: DataFrame) -> DataFrame:
    """The sales fact widened through its declared keys (inner joins: unmatched rows drop)."""
    p = products.select("product_sk", F.col("product_id").alias("_pid"), "product_name", "brand", "category")
    v = vendors.select("vendor_sk", F.col("vendor_id").alias("_vid"), "vendor_name")
    d = dates.select(F.col("date_sk").alias("order_date_sk"), F.col("year"), F.col("month"))
    # The calendar is bounded (at most 366 rows a year), so it is broadcast.
    star = (
        with_customer(sales, customers, ["customer_name", "segment", "region"])
        .withColumn("_cid", F.col("customer_id"))
        .drop("product_id", "vendor_id")
        .join(p, "product_sk")
        .join(v, "vendor_sk")
        .join(F.broadcast(d), "order_date_sk")
    )
    return star.select(
        "order_id",
        F.col("_cid").alias("customer_id"),
        "customer_name",
        "segment",
        "region",
        F.col("_pid").alias("product_id"),
        "product_name",
        "brand",
        "category",
        F.col("_vid").alias("vendor_id"),
        "vendor_name",
        "order_date_key",
        "year",
        "month",
        "sales",
        "quantity",
        "discount",
        "profit",
        "order_status",
    )


def returns_star(returns: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """The returns fact widened with customer and calendar attributes."""
    d = dates.select(F.col("date_sk").alias("return_date_sk"), "year", "month")
    star = (
        with_customer(returns, customers, ["customer_name", "segment", "region"])
        .withColumn("_cid", F.col("customer_id"))
        .join(F.broadcast(d), "return_date_sk")
    )
    return star.select(
        "order_id",
        F.col("_cid").alias("customer_id"),
        "customer_name",
        "segment",
        "region",
        "vendor_id",
        "return_date_key",
        "year",
        "month",
        "refund_amount",
        "return_reason",
        "return_status",
    )
