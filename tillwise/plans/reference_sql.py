"""Reference SQL for the retail jobs, written for DuckDB over the same tables.

Each constant is a standalone statement over views named like the raw
tables (``raw_customers`` …). They restate what the Spark jobs compute in
plain SQL so tests can compare the two. Columns whose values are open
(surrogate keys, run times) are filled with DuckDB's own hash or clock.
Money is summed as DECIMAL(38,10) and rounded half up; ratios are rounded
half up from their exact quotient in 128-bit integer arithmetic.
"""

from __future__ import annotations


def _sum2(expr: str, places: int = 2) -> str:
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(38,10))), {places}) AS DOUBLE)"


def _dec(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38,10))"


def _half_up(num: str, den: str, places: int = 2, scale: int = 1) -> str:
    """``num * scale / den`` rounded half away from zero; null for a zero divisor."""
    n = f"CAST(CAST(({num}) AS DECIMAL(38,10)) * {scale * 10**10} AS HUGEINT)"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    f = 10**places
    return (
        f"(CASE WHEN {d} = 0 THEN NULL WHEN {n} = 0 THEN 0.0 ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {f} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {float(f)} END)"
    )


def _mean2(expr: str, places: int = 2) -> str:
    return _half_up(f"sum(CAST({expr} AS DECIMAL(38,10)))", f"count({expr})", places)


def _parse(col: str, layouts: list[tuple[str, str]]) -> str:
    parts = [f"CASE WHEN regexp_full_match({col}, '{rx}') THEN try_strptime({col}, '{fmt}') END" for rx, fmt in layouts]
    return "coalesce(" + ", ".join(parts) + ")"


_ORDER_LAYOUTS = [
    (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%m/%d/%Y %H:%M"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", "%Y-%m-%d %H:%M"),
    (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d", "%Y-%m-%dT%H:%M:%S"),
]
_RETURN_LAYOUTS = [
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{2}-\d{2}-\d{4}", "%m-%d-%Y"),
    (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d", "%Y-%m-%dT%H:%M:%S"),
]


def _snapshot(cols: list[str]) -> str:
    fields = ", ".join(f"{c} := coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in cols)
    return f"CAST(to_json(struct_pack({fields})) AS VARCHAR)"


def _failures(pairs: list[tuple[str, str, str]]) -> str:
    """List of (affected_field, issue_type) structs for the failed rules."""
    items = ", ".join(
        f"CASE WHEN {fail} THEN {{'affected_field': '{field}', 'issue_type': '{issue}'}} END"
        for fail, field, issue in pairs
    )
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_AMOUNT = r"regexp_replace({c}, '[^0-9.\-]', '', 'g')"

# Harmonised rows with one failure flag per rule, per entity.
FLAGGED_CUSTOMERS_SQL = f"""
SELECT *,
  customer_id IS NULL AS f1, customer_name IS NULL AS f2,
  coalesce(segment NOT IN ('Consumer', 'Corporate', 'Home Office'), true) AS f3,
  coalesce(region NOT IN ('East', 'West', 'South', 'Central', 'North'), true) AS f4
FROM (
  SELECT coalesce(customer_id, CustomerID, cust_id, customer_identifier) AS customer_id,
    coalesce(customer_name, full_name) AS customer_name,
    coalesce(customer_email, email_address) AS customer_email,
    CASE WHEN upper(trim(coalesce(segment, customer_segment))) IN ('CONS', 'COSUMER') THEN 'Consumer'
         WHEN upper(trim(coalesce(segment, customer_segment))) = 'CORP' THEN 'Corporate'
         WHEN upper(trim(coalesce(segment, customer_segment))) = 'HO' THEN 'Home Office'
         ELSE trim(coalesce(segment, customer_segment)) END AS segment,
    CASE WHEN regexp_matches(_source_file, '(^|/)(Region 4|Region%204|Region4)/') THEN state ELSE city END AS city,
    CASE WHEN regexp_matches(_source_file, '(^|/)(Region 4|Region%204|Region4)/') THEN city ELSE state END AS state,
    CASE WHEN upper(trim(region)) = 'W' THEN 'West' WHEN upper(trim(region)) = 'S' THEN 'South'
         ELSE trim(region) END AS region,
    coalesce(segment, customer_segment) AS _raw_segment, region AS _raw_region,
    _source_file, _load_timestamp
  FROM raw_customers)
"""

FLAGGED_ORDERS_SQL = f"""
SELECT *,
  order_id IS NULL AS f1, customer_id IS NULL AS f2,
  coalesce(ship_mode NOT IN ('First Class', 'Second Class', 'Standard Class', 'Same Day'), true) AS f3,
  coalesce(order_status NOT IN ('canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable'), true) AS f4,
  order_purchase_date IS NULL AS f5
FROM (
  SELECT order_id, customer_id, vendor_id,
    CASE trim(ship_mode) WHEN '1st Class' THEN 'First Class' WHEN '1st' THEN 'First Class'
      WHEN '2nd Class' THEN 'Second Class' WHEN '2nd' THEN 'Second Class'
      WHEN 'Std Class' THEN 'Standard Class' WHEN 'Std' THEN 'Standard Class'
      ELSE trim(ship_mode) END AS ship_mode,
    lower(trim(order_status)) AS order_status,
    {_parse('order_purchase_date', _ORDER_LAYOUTS)} AS order_purchase_date,
    order_purchase_date AS _raw_order_date, ship_mode AS _raw_ship_mode, order_status AS _raw_order_status,
    _source_file, _load_timestamp
  FROM raw_orders)
"""

FLAGGED_TRANSACTIONS_SQL = f"""
SELECT *,
  order_id IS NULL AS f1, product_id IS NULL AS f2,
  coalesce(NOT (sales >= 0), true) AS f3,
  coalesce(NOT (quantity > 0), true) AS f4,
  coalesce(NOT (discount >= 0 AND discount <= 1), true) AS f5
FROM (
  SELECT order_id, product_id,
    TRY_CAST({_AMOUNT.format(c='sales')} AS DOUBLE) AS sales,
    TRY_CAST(trunc(TRY_CAST(quantity AS DOUBLE)) AS INTEGER) AS quantity,
    CASE WHEN contains(discount, '%') THEN TRY_CAST(replace(discount, '%', '') AS DOUBLE) / 100.0
         ELSE TRY_CAST(discount AS DOUBLE) END AS discount,
    TRY_CAST(profit AS DOUBLE) AS profit,
    payment_type,
    {_AMOUNT.format(c='sales')} AS _raw_sales, quantity AS _raw_quantity, discount AS _raw_discount,
    _source_file, _load_timestamp
  FROM raw_transactions)
"""

FLAGGED_RETURNS_SQL = f"""
SELECT *,
  order_id IS NULL AS f1,
  coalesce(NOT (refund_amount >= 0), true) AS f2,
  coalesce(return_status NOT IN ('Approved', 'Pending', 'Rejected'), true) AS f3,
  coalesce(return_reason = 'Unknown', true) AS f4,
  return_date IS NULL AS f5
FROM (
  SELECT coalesce(order_id, OrderId) AS order_id,
    CASE WHEN trim(coalesce(return_reason, reason)) = '?' THEN 'Unknown' ELSE trim(coalesce(return_reason, reason)) END AS return_reason,
    CASE upper(trim(coalesce(return_status, status))) WHEN 'APPRVD' THEN 'Approved' WHEN 'PENDG' THEN 'Pending'
      WHEN 'RJCTD' THEN 'Rejected' ELSE trim(coalesce(return_status, status)) END AS return_status,
    CASE WHEN coalesce(refund_amount, amount) = '?' THEN NULL
         ELSE TRY_CAST({_AMOUNT.format(c='coalesce(refund_amount, amount)')} AS DOUBLE) END AS refund_amount,
    {_parse('coalesce(return_date, date_of_return)', _RETURN_LAYOUTS)} AS return_date,
    coalesce(return_reason, reason) AS _raw_return_reason,
    coalesce(return_status, status) AS _raw_return_status,
    coalesce(refund_amount, amount) AS _raw_refund_amount,
    coalesce(return_date, date_of_return) AS _raw_return_date,
    _source_file, _load_timestamp
  FROM raw_returns)
"""

FLAGGED_PRODUCTS_SQL = """
SELECT *, product_id IS NULL AS f1, product_name IS NULL AS f2
FROM (
  SELECT product_id, trim(product_name) AS product_name, trim(brand) AS brand, trim(categories) AS category,
    CAST(TRY_CAST(trunc(TRY_CAST(upc AS DOUBLE)) AS BIGINT) AS VARCHAR) AS upc,
    _source_file, _load_timestamp
  FROM raw_products)
"""

FLAGGED_VENDORS_SQL = """
SELECT *, vendor_id IS NULL AS f1, vendor_name IS NULL AS f2
FROM (SELECT trim(vendor_id) AS vendor_id, trim(vendor_name) AS vendor_name, _source_file, _load_timestamp FROM raw_vendors)
"""

# (entity, key, rule flags as (flag column, rule name, field, issue), snapshot fields)
_ENTITIES = {
    "customers": (
        "customer_id",
        [
            ("f1", "customer_id_null", "customer_id", "missing_value"),
            ("f2", "customer_name_null", "customer_name", "missing_value"),
            ("f3", "invalid_segment", "segment", "invalid_value"),
            ("f4", "invalid_region", "region", "invalid_value"),
        ],
        ["customer_id", "customer_name", "customer_email", "segment", "region", "_raw_segment", "_raw_region"],
        "customer_id, customer_name, customer_email, segment, city, state, region, _source_file, _load_timestamp",
    ),
    "orders": (
        "order_id",
        [
            ("f1", "order_id_null", "order_id", "missing_value"),
            ("f2", "customer_id_null", "customer_id", "missing_value"),
            ("f3", "invalid_ship_mode", "ship_mode", "invalid_value"),
            ("f4", "invalid_order_status", "order_status", "invalid_value"),
            ("f5", "unparseable_date", "order_purchase_date", "parse_failure"),
        ],
        ["order_id", "customer_id", "vendor_id", "ship_mode", "order_status", "_raw_ship_mode", "_raw_order_status", "_raw_order_date"],
        "order_id, customer_id, vendor_id, ship_mode, order_status, order_purchase_date, _raw_order_date, _source_file, _load_timestamp",
    ),
    "transactions": (
        "order_id",
        [
            ("f1", "order_id_null", "order_id", "missing_value"),
            ("f2", "product_id_null", "product_id", "missing_value"),
            ("f3", "negative_sales", "sales", "out_of_range"),
            ("f4", "non_positive_quantity", "quantity", "out_of_range"),
            ("f5", "discount_out_of_range", "discount", "out_of_range"),
        ],
        ["order_id", "product_id", "sales", "quantity", "discount", "_raw_sales", "_raw_quantity", "_raw_discount"],
        "order_id, product_id, sales, quantity, discount, profit, payment_type, _raw_sales, _raw_quantity, _raw_discount, _source_file, _load_timestamp",
    ),
    "returns": (
        "order_id",
        [
            ("f1", "order_id_null", "order_id", "missing_value"),
            ("f2", "negative_refund", "refund_amount", "out_of_range"),
            ("f3", "invalid_return_status", "return_status", "invalid_value"),
            ("f4", "invalid_return_reason", "return_reason", "invalid_value"),
            ("f5", "unparseable_return_date", "return_date", "parse_failure"),
        ],
        [
            "order_id",
            "return_reason",
            "return_status",
            "refund_amount",
            "return_date",
            "_raw_return_reason",
            "_raw_return_status",
            "_raw_refund_amount",
            "_raw_return_date",
        ],
        "order_id, return_reason, return_status, refund_amount, return_date, _raw_return_reason, _raw_return_status, _raw_refund_amount, _raw_return_date, _source_file, _load_timestamp",
    ),
    "products": (
        "product_id",
        [
            ("f1", "product_id_null", "product_id", "missing_value"),
            ("f2", "product_name_null", "product_name", "missing_value"),
        ],
        ["product_id", "product_name"],
        "product_id, product_name, brand, category, upc, _source_file, _load_timestamp",
    ),
    "vendors": (
        "vendor_id",
        [
            ("f1", "vendor_id_null", "vendor_id", "missing_value"),
            ("f2", "vendor_name_null", "vendor_name", "missing_value"),
        ],
        ["vendor_id", "vendor_name"],
        "vendor_id, vendor_name, _source_file, _load_timestamp",
    ),
}

_FLAGGED = {
    "customers": FLAGGED_CUSTOMERS_SQL,
    "orders": FLAGGED_ORDERS_SQL,
    "transactions": FLAGGED_TRANSACTIONS_SQL,
    "returns": FLAGGED_RETURNS_SQL,
    "products": FLAGGED_PRODUCTS_SQL,
    "vendors": FLAGGED_VENDORS_SQL,
}


def _any(entity: str) -> str:
    return " OR ".join(f[0] for f in _ENTITIES[entity][1])


def _clean(entity: str) -> str:
    return f"SELECT {_ENTITIES[entity][3]} FROM flagged_{entity} WHERE NOT ({_any(entity)})"


def _rejected(entity: str) -> str:
    key, rules, snap, _ = _ENTITIES[entity]
    failures = _failures([(f, field, issue) for f, _, field, issue in rules])
    return (
        f"SELECT 'clean_{entity}' AS source_table, CAST({key} AS VARCHAR) AS record_key, "
        f"u.x.affected_field AS affected_field, u.x.issue_type AS issue_type, {_snapshot(snap)} AS record_data, "
        f"_source_file, now() AS rejected_at "
        f"FROM (SELECT *, unnest({failures}) AS x FROM flagged_{entity} WHERE {_any(entity)}) u"
    )


def _counts(entity: str) -> str:
    key = _ENTITIES[entity][0]
    rules = _ENTITIES[entity][1]
    per_row = " + ".join(f"CAST({f[0]} AS BIGINT)" for f in rules)
    return (
        f"SELECT '{entity}' AS entity, count(*) AS bronze_count, "
        f"count(*) FILTER (WHERE NOT ({_any(entity)})) AS silver_count, "
        f"count(*) FILTER (WHERE {_any(entity)}) AS rejected_rows, "
        f"count(DISTINCT CASE WHEN {_any(entity)} THEN struct_pack(k := CAST({key} AS VARCHAR), f := _source_file) END) AS rejected_count, "
        f"sum({per_row}) AS quarantine_rows FROM flagged_{entity}"
    )


def _metrics(entity: str) -> str:
    rows = []
    for i, (f, name, _, _) in enumerate(_ENTITIES[entity][1]):
        rows.append(
            f"SELECT '{entity}' AS entity, '{name}' AS rule, count(*) FILTER (WHERE NOT {f}) AS passed_rows, "
            f"count(*) FILTER (WHERE {f}) AS failed_rows FROM flagged_{entity}"
        )
    return " UNION ALL ".join(rows)


_APPROVED = "count(*) FILTER (WHERE r.return_status = 'Approved')"

_ENTITY_ORDER = ["customers", "orders", "transactions", "returns", "products", "vendors"]

# Shared relations, in dependency order. Each query's statement includes them all
# as CTEs; DuckDB evaluates only the ones its final SELECT reaches.
_BASE: list[tuple[str, str]] = []
for _e in _ENTITY_ORDER:
    _BASE.append((f"flagged_{_e}", _FLAGGED[_e]))
    _BASE.append((f"clean_{_e}", _clean(_e)))

_BASE += [
    ("rejected_records", " UNION ALL ".join(_rejected(e) for e in _ENTITY_ORDER)),
    ("entity_counts", " UNION ALL ".join(_counts(e) for e in _ENTITY_ORDER)),
    (
        "audit_log",
        "SELECT entity, bronze_count, silver_count, rejected_count, bronze_count - silver_count - rejected_count AS reconciliation_diff, "
        "rejected_rows, bronze_count - silver_count - rejected_rows AS exact_diff, now() AS audit_timestamp FROM entity_counts",
    ),
    ("expectation_metrics", " UNION ALL ".join(_metrics(e) for e in _ENTITY_ORDER)),
    (
        "dim_customers",
        "SELECT CAST(hash(customer_id) >> 1 AS BIGINT) AS customer_sk, customer_id, customer_name, customer_email, segment, city, state, region "
        "FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _load_timestamp DESC, customer_email IS NULL, "
        "_source_file NULLS FIRST, customer_name NULLS FIRST, customer_email NULLS FIRST, segment NULLS FIRST, city NULLS FIRST, "
        "state NULLS FIRST, region NULLS FIRST) AS rn FROM clean_customers) WHERE rn = 1",
    ),
    (
        "dim_products",
        "SELECT CAST(hash(product_id) >> 1 AS BIGINT) AS product_sk, product_id, product_name, brand, category, upc FROM clean_products",
    ),
    ("dim_vendors", "SELECT CAST(hash(vendor_id) >> 1 AS BIGINT) AS vendor_sk, vendor_id, vendor_name FROM clean_vendors"),
    (
        "dim_dates",
        "SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_sk, CAST(d AS DATE) AS date_key, "
        "CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, "
        "monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, "
        "dayofweek(d) IN (0, 6) AS is_weekend "
        "FROM (SELECT unnest(generate_series(make_date(year(min(x)), 1, 1), make_date(year(max(x)), 12, 31), INTERVAL 1 DAY)) AS d "
        "FROM (SELECT CAST(order_purchase_date AS DATE) AS x FROM clean_orders UNION ALL "
        "SELECT CAST(return_date AS DATE) FROM clean_returns) HAVING count(x) > 0)",
    ),
    (
        "fact_sales",
        "SELECT CAST(hash(o.order_id, t.product_id, t.sales, p.product_sk, v.vendor_sk) >> 1 AS BIGINT) AS sales_sk, "
        "o.order_id, c.customer_sk, o.customer_id, p.product_sk, t.product_id, v.vendor_sk, o.vendor_id, "
        "CAST(strftime(CAST(o.order_purchase_date AS DATE), '%Y%m%d') AS BIGINT) AS order_date_sk, "
        "CAST(o.order_purchase_date AS DATE) AS order_date_key, t.sales, t.quantity, t.discount, t.profit, "
        "o.ship_mode, o.order_status, o.order_purchase_date, t.payment_type "
        "FROM clean_transactions t JOIN clean_orders o ON t.order_id = o.order_id "
        "LEFT JOIN dim_customers c ON o.customer_id = c.customer_id "
        "LEFT JOIN dim_products p ON t.product_id = p.product_id "
        "LEFT JOIN dim_vendors v ON o.vendor_id = v.vendor_id",
    ),
    (
        "fact_returns",
        "SELECT CAST(hash(r.order_id, r.refund_amount, r.return_date, v.vendor_sk) >> 1 AS BIGINT) AS return_sk, "
        "r.order_id, c.customer_sk, o.customer_id, v.vendor_sk, o.vendor_id, "
        "CAST(strftime(CAST(r.return_date AS DATE), '%Y%m%d') AS BIGINT) AS return_date_sk, "
        "CAST(r.return_date AS DATE) AS return_date_key, r.refund_amount, r.return_reason, r.return_status, r.return_date "
        "FROM clean_returns r LEFT JOIN clean_orders o ON r.order_id = o.order_id "
        "LEFT JOIN dim_customers c ON o.customer_id = c.customer_id "
        "LEFT JOIN dim_vendors v ON o.vendor_id = v.vendor_id",
    ),
    (
        "order_totals",
        f"SELECT order_id, sum({_dec('sales')}) AS total, count(*) AS lines FROM fact_sales GROUP BY order_id",
    ),
    (
        "bridge_return_products",
        "SELECT r.order_id, s.product_sk, s.product_id, r.return_date_sk, r.return_date_key, r.return_reason, r.return_status, "
        "r.refund_amount, s.sales AS line_sales, CAST(t.total AS DOUBLE) AS total_order_sales, "
        f"{_half_up('s.sales', 't.total', 4)} AS allocation_weight, "
        f"{_half_up(_dec('r.refund_amount') + ' * ' + _dec('s.sales'), 't.total', 2)} AS allocated_refund "
        "FROM fact_returns r JOIN fact_sales s ON r.order_id = s.order_id JOIN order_totals t ON t.order_id = r.order_id",
    ),
    (
        "return_allocation_check",
        "SELECT order_id, refund_amount, count(*) AS line_count, CAST(sum(CAST(share AS DECIMAL(38,10))) AS DOUBLE) AS allocated_total, "
        "CAST(round(CAST(refund_amount AS DECIMAL(38,10)) - sum(CAST(share AS DECIMAL(38,10))), 2) AS DOUBLE) AS gap "
        f"FROM (SELECT r._rid, r.order_id, r.refund_amount, {_half_up(_dec('r.refund_amount') + ' * ' + _dec('s.sales'), 't.total', 2)} AS share "
        "FROM (SELECT *, row_number() OVER () AS _rid FROM fact_returns) r JOIN fact_sales s ON r.order_id = s.order_id "
        "JOIN order_totals t ON t.order_id = r.order_id WHERE t.total <> 0) GROUP BY _rid, order_id, refund_amount",
    ),
    (
        "sales_star",
        "SELECT s.order_id, c.customer_id, c.customer_name, c.segment, c.region, p.product_id, p.product_name, p.brand, p.category, "
        "v.vendor_id, v.vendor_name, s.order_date_key, d.year, d.month, s.sales, s.quantity, s.discount, s.profit, s.order_status "
        "FROM fact_sales s JOIN dim_customers c ON s.customer_sk = c.customer_sk JOIN dim_products p ON s.product_sk = p.product_sk "
        "JOIN dim_vendors v ON s.vendor_sk = v.vendor_sk JOIN dim_dates d ON s.order_date_sk = d.date_sk",
    ),
    (
        "returns_star",
        "SELECT r.order_id, c.customer_id, c.customer_name, c.segment, c.region, r.vendor_id, r.return_date_key, d.year, d.month, "
        "r.refund_amount, r.return_reason, r.return_status "
        "FROM fact_returns r JOIN dim_customers c ON r.customer_sk = c.customer_sk JOIN dim_dates d ON r.return_date_sk = d.date_sk",
    ),
    (
        "mv_revenue_by_region",
        "SELECT d.year, d.month, d.month_name, c.region, count(DISTINCT s.order_id) AS order_count, "
        f"{_sum2('s.sales')} AS total_sales, {_sum2('s.profit')} AS total_profit, CAST(sum(s.quantity) AS BIGINT) AS total_quantity, "
        "count(DISTINCT s.customer_id) AS unique_customers "
        "FROM fact_sales s JOIN dim_customers c ON s.customer_id = c.customer_id JOIN dim_dates d ON s.order_date_key = d.date_key "
        "GROUP BY 1, 2, 3, 4",
    ),
    (
        "mv_monthly_revenue_by_region",
        "SELECT d.year, d.month, d.month_name, c.region, count(DISTINCT s.order_id) AS order_count, "
        f"{_sum2('s.sales')} AS total_revenue, {_sum2('s.profit')} AS total_profit, CAST(sum(s.quantity) AS BIGINT) AS total_quantity, "
        f"count(DISTINCT s.customer_id) AS unique_customers, {_mean2('s.sales')} AS avg_order_value "
        "FROM fact_sales s JOIN dim_customers c ON s.customer_sk = c.customer_sk JOIN dim_dates d ON s.order_date_sk = d.date_sk "
        "GROUP BY 1, 2, 3, 4",
    ),
    (
        "mv_segment_profitability",
        "SELECT c.segment, c.region, count(DISTINCT s.order_id) AS order_count, count(DISTINCT s.customer_id) AS customer_count, "
        f"{_sum2('s.sales')} AS total_revenue, {_sum2('s.profit')} AS total_profit, "
        f"{_half_up('sum(' + _dec('s.profit') + ')', 'sum(' + _dec('s.sales') + ')', 2, 100)} AS profit_margin_pct, "
        f"{_mean2('s.discount', 4)} AS avg_discount "
        "FROM fact_sales s JOIN dim_customers c ON s.customer_sk = c.customer_sk GROUP BY 1, 2",
    ),
    (
        "mv_return_rate_by_vendor",
        "SELECT a.vendor_id, a.vendor_name, a.total_orders, a.total_sales, coalesce(b.n, 0) AS return_order_count, "
        f"coalesce(b.refunded, 0.0) AS total_refunded, {_half_up('coalesce(b.n, 0)', 'a.total_orders', 2, 100)} AS return_rate_pct "
        f"FROM (SELECT s.vendor_id, v.vendor_name, count(DISTINCT s.order_id) AS total_orders, {_sum2('s.sales')} AS total_sales "
        "FROM fact_sales s JOIN dim_vendors v ON s.vendor_id = v.vendor_id GROUP BY 1, 2) a "
        f"LEFT JOIN (SELECT vendor_id, count(DISTINCT order_id) AS n, {_sum2('refund_amount')} AS refunded FROM fact_returns "
        "WHERE vendor_id IS NOT NULL GROUP BY 1) b ON a.vendor_id = b.vendor_id",
    ),
    (
        "product_region_sales",
        f"SELECT p.product_id, p.product_name, p.brand, c.region, {_sum2('s.sales')} AS total_sales, "
        "CAST(sum(s.quantity) AS BIGINT) AS total_quantity, count(DISTINCT s.order_id) AS order_count, "
        f"{_sum2('s.profit')} AS total_profit "
        "FROM fact_sales s JOIN dim_products p ON s.product_id = p.product_id JOIN dim_customers c ON s.customer_id = c.customer_id "
        "GROUP BY 1, 2, 3, 4",
    ),
    (
        "mv_slow_moving_products",
        "SELECT x.*, x.total_quantity <= q.p25 AS is_slow_moving FROM product_region_sales x JOIN "
        "(SELECT region, quantile_disc(total_quantity, 0.25) AS p25 FROM product_region_sales GROUP BY region) q "
        "ON x.region = q.region",
    ),
    (
        "return_history",
        "SELECT c.customer_id, c.customer_name, c.segment, c.region, count(*) AS total_returns, "
        f"{_sum2('r.refund_amount')} AS total_refund_value, {_mean2('r.refund_amount')} AS avg_refund_per_return, "
        "count(DISTINCT r.return_reason) AS distinct_reason_count, "
        "array_to_string(list_sort(list_distinct(list(r.return_reason))), ', ') AS return_reasons, "
        "count(*) FILTER (WHERE r.return_status = 'Approved') AS approved_count, "
        f"{_half_up(_APPROVED, 'count(*)', 2, 100)} AS approval_rate_pct, "
        "min(r.return_date) AS first_return_date, max(r.return_date) AS last_return_date "
        "FROM fact_returns r JOIN dim_customers c ON r.customer_sk = c.customer_sk WHERE r.customer_sk IS NOT NULL "
        "GROUP BY 1, 2, 3, 4",
    ),
    (
        "mv_customer_return_history",
        "SELECT customer_id, customer_name, segment, region, total_returns, total_refund_value, avg_refund_per_return, "
        "distinct_reason_count, return_reasons, approved_count, approval_rate_pct, first_return_date, last_return_date "
        "FROM return_history",
    ),
    (
        "mv_return_reason_analysis",
        f"SELECT r.return_reason, c.region, count(*) AS return_count, {_sum2('r.refund_amount')} AS total_refunded, "
        f"{_mean2('r.refund_amount')} AS avg_refund, count(DISTINCT r.customer_id) AS unique_customers, "
        "count(*) FILTER (WHERE r.return_status = 'Approved') AS approved_count, "
        "count(*) FILTER (WHERE r.return_status = 'Rejected') AS rejected_count "
        "FROM fact_returns r JOIN dim_customers c ON r.customer_sk = c.customer_sk GROUP BY 1, 2",
    ),
    (
        "vpp_joined",
        "SELECT s.order_id, s.product_sk, v.vendor_id, v.vendor_name, p.product_id, p.product_name, p.brand, c.region, "
        "s.sales, s.quantity, s.profit FROM fact_sales s JOIN dim_vendors v ON s.vendor_sk = v.vendor_sk "
        "JOIN dim_products p ON s.product_sk = p.product_sk JOIN dim_customers c ON s.customer_sk = c.customer_sk",
    ),
    (
        "mv_vendor_product_performance",
        "SELECT a.vendor_id, a.vendor_name, a.product_id, a.product_name, a.brand, a.region, a.order_count, a.total_sales, "
        "a.total_quantity, a.total_profit, coalesce(b.n, 0) AS return_count, coalesce(b.refund, 0.0) AS total_allocated_refund "
        f"FROM (SELECT vendor_id, vendor_name, product_id, product_name, brand, region, count(DISTINCT order_id) AS order_count, "
        f"{_sum2('sales')} AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity, {_sum2('profit')} AS total_profit "
        "FROM vpp_joined GROUP BY 1, 2, 3, 4, 5, 6) a "
        f"LEFT JOIN (SELECT k.vendor_id, k.product_id, count(*) AS n, {_sum2('b.allocated_refund')} AS refund "
        "FROM bridge_return_products b JOIN (SELECT DISTINCT order_id, product_sk, vendor_id, product_id FROM vpp_joined) k "
        "ON b.order_id = k.order_id AND b.product_sk = k.product_sk GROUP BY 1, 2) b "
        "ON a.vendor_id = b.vendor_id AND a.product_id = b.product_id",
    ),
    (
        "mv_product_return_impact",
        f"SELECT p.product_id, p.product_name, p.brand, k.region, count(*) AS return_line_count, "
        f"{_sum2('b.allocated_refund')} AS total_return_cost, {_mean2('b.allocated_refund')} AS avg_return_cost, "
        f"{_sum2('b.allocation_weight', 4)} AS total_allocation_weight "
        "FROM bridge_return_products b JOIN (SELECT DISTINCT s.order_id, s.product_sk, c.region FROM fact_sales s "
        "JOIN dim_customers c ON s.customer_sk = c.customer_sk) k ON b.order_id = k.order_id AND b.product_sk = k.product_sk "
        "JOIN dim_products p ON b.product_sk = p.product_sk GROUP BY 1, 2, 3, 4",
    ),
    (
        "return_profiles",
        "SELECT customer_id, customer_name, segment, region, total_returns, total_refund_value, avg_refund_per_return, "
        "distinct_reason_count, return_reasons, approved_count, approval_rate_pct AS approval_rate FROM return_history",
    ),
    (
        "fraud_thresholds",
        "SELECT CAST(greatest(quantile_disc(total_returns, 0.75), 3) AS DOUBLE) AS count_threshold, "
        "CAST(quantile_disc(total_refund_value, 0.75) AS DOUBLE) AS refund_threshold, "
        "CAST(quantile_disc(avg_refund_per_return, 0.75) AS DOUBLE) AS avg_refund_threshold "
        "FROM return_profiles HAVING count(*) > 0",
    ),
    (
        "return_anomaly_scores",
        "SELECT *, CAST(score_high_return_count + score_high_total_refund + score_high_avg_refund + score_high_approval_rate "
        "+ score_multiple_reasons AS INTEGER) AS anomaly_score, "
        "concat_ws(', ', CASE WHEN score_high_return_count > 0 THEN 'high_return_count (20)' END, "
        "CASE WHEN score_high_total_refund > 0 THEN 'high_total_refund (25)' END, "
        "CASE WHEN score_high_avg_refund > 0 THEN 'high_avg_refund (20)' END, "
        "CASE WHEN score_high_approval_rate > 0 THEN 'high_approval_rate (15)' END, "
        "CASE WHEN score_multiple_reasons > 0 THEN 'multiple_reasons (20)' END) AS rules_violated "
        "FROM (SELECT p.*, "
        "CAST(CASE WHEN p.total_returns > t.count_threshold THEN 20 ELSE 0 END AS INTEGER) AS score_high_return_count, "
        "CAST(CASE WHEN p.total_refund_value > t.refund_threshold THEN 25 ELSE 0 END AS INTEGER) AS score_high_total_refund, "
        "CAST(CASE WHEN p.avg_refund_per_return > t.avg_refund_threshold THEN 20 ELSE 0 END AS INTEGER) AS score_high_avg_refund, "
        "CAST(CASE WHEN p.approval_rate > 90 AND p.total_returns >= 2 THEN 15 ELSE 0 END AS INTEGER) AS score_high_approval_rate, "
        "CAST(CASE WHEN p.distinct_reason_count >= 3 THEN 20 ELSE 0 END AS INTEGER) AS score_multiple_reasons "
        "FROM return_profiles p CROSS JOIN fraud_thresholds t)",
    ),
]


def _statement(final: str) -> str:
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in _BASE)
    return f"WITH {ctes}\n{final}"


CLEAN_CUSTOMERS_SQL = _statement("SELECT * FROM clean_customers")
CLEAN_ORDERS_SQL = _statement("SELECT * FROM clean_orders")
CLEAN_TRANSACTIONS_SQL = _statement("SELECT * FROM clean_transactions")
CLEAN_RETURNS_SQL = _statement("SELECT * FROM clean_returns")
CLEAN_PRODUCTS_SQL = _statement("SELECT * FROM clean_products")
CLEAN_VENDORS_SQL = _statement("SELECT * FROM clean_vendors")
REJECTED_RECORDS_SQL = _statement("SELECT * FROM rejected_records")
AUDIT_LOG_SQL = _statement("SELECT * FROM audit_log")
EXPECTATION_METRICS_SQL = _statement("SELECT * FROM expectation_metrics")
ISSUE_SUMMARY_SQL = _statement(
    "SELECT g.entity, g.affected_field, g.issue_type, CAST(g.n AS INTEGER) AS rejected_count, "
    "CAST(coalesce(a.bronze_count, 0) AS INTEGER) AS total_entity_records, "
    f"CASE WHEN coalesce(a.bronze_count, 0) = 0 THEN 0.0 ELSE {_half_up('g.n', 'a.bronze_count', 2, 100)} END AS rejection_rate_pct, "
    "to_json(g.samples) AS sample_records "
    "FROM (SELECT regexp_replace(source_table, '^clean_', '') AS entity, affected_field, issue_type, count(*) AS n, "
    "list_slice(list_sort(list(record_data)), 1, 3) AS samples FROM rejected_records GROUP BY 1, 2, 3) g "
    "LEFT JOIN audit_log a ON a.entity = g.entity"
)
REJECTION_RANKING_SQL = _statement(
    "SELECT x.entity, x.issue_type, x.rejected_count, "
    "CAST(rank() OVER (ORDER BY x.rejected_count DESC) AS INTEGER) AS rank_in_all, e.entity_total, e.entity_rank "
    "FROM (SELECT regexp_replace(source_table, '^clean_', '') AS entity, issue_type, count(*) AS rejected_count "
    "FROM rejected_records GROUP BY 1, 2) x JOIN (SELECT regexp_replace(source_table, '^clean_', '') AS entity, "
    "count(*) AS entity_total, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS entity_rank "
    "FROM rejected_records GROUP BY 1) e ON x.entity = e.entity"
)
DIM_CUSTOMERS_SQL = _statement("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _statement("SELECT * FROM dim_products")
DIM_VENDORS_SQL = _statement("SELECT * FROM dim_vendors")
DIM_DATES_SQL = _statement("SELECT * FROM dim_dates")
FACT_SALES_SQL = _statement("SELECT * FROM fact_sales")
FACT_RETURNS_SQL = _statement("SELECT * FROM fact_returns")
BRIDGE_RETURN_PRODUCTS_SQL = _statement("SELECT * FROM bridge_return_products")
RETURN_ALLOCATION_CHECK_SQL = _statement("SELECT * FROM return_allocation_check")
SALES_STAR_SQL = _statement("SELECT * FROM sales_star")
RETURNS_STAR_SQL = _statement("SELECT * FROM returns_star")
MV_REVENUE_BY_REGION_SQL = _statement("SELECT * FROM mv_revenue_by_region")
MV_RETURN_RATE_BY_VENDOR_SQL = _statement("SELECT * FROM mv_return_rate_by_vendor")
MV_SLOW_MOVING_PRODUCTS_SQL = _statement("SELECT * FROM mv_slow_moving_products")
MV_MONTHLY_REVENUE_BY_REGION_SQL = _statement("SELECT * FROM mv_monthly_revenue_by_region")
MV_SEGMENT_PROFITABILITY_SQL = _statement("SELECT * FROM mv_segment_profitability")
MV_CUSTOMER_RETURN_HISTORY_SQL = _statement("SELECT * FROM mv_customer_return_history")
MV_RETURN_REASON_ANALYSIS_SQL = _statement("SELECT * FROM mv_return_reason_analysis")
MV_VENDOR_PRODUCT_PERFORMANCE_SQL = _statement("SELECT * FROM mv_vendor_product_performance")
MV_PRODUCT_RETURN_IMPACT_SQL = _statement("SELECT * FROM mv_product_return_impact")
RETURN_PROFILES_SQL = _statement("SELECT * FROM return_profiles")
FRAUD_THRESHOLDS_SQL = _statement("SELECT * FROM fraud_thresholds")
RETURN_ANOMALY_SCORES_SQL = _statement("SELECT * FROM return_anomaly_scores")
FLAGGED_CUSTOMERS_REPORT_SQL = _statement(
    "SELECT customer_id, customer_name, segment, region, total_returns, total_refund_value, anomaly_score, rules_violated, "
    "CAST(row_number() OVER (ORDER BY anomaly_score DESC, total_refund_value DESC, customer_id) AS INTEGER) AS position "
    "FROM return_anomaly_scores WHERE anomaly_score >= 40"
)
REVENUE_BY_REGION_SQL = _statement(
    f"SELECT region, total_sales, CAST(row_number() OVER (ORDER BY total_sales DESC, region) AS INTEGER) AS position FROM ("
    f"SELECT c.region, {_sum2('s.sales')} AS total_sales FROM fact_sales s JOIN dim_customers c ON s.customer_sk = c.customer_sk "
    "GROUP BY 1)"
)
REVENUE_BY_REGION_2017_SQL = _statement(
    f"SELECT region, total_sales, CAST(row_number() OVER (ORDER BY total_sales DESC, region) AS INTEGER) AS position FROM ("
    f"SELECT c.region, {_sum2('s.sales')} AS total_sales FROM fact_sales s JOIN dim_customers c ON s.customer_sk = c.customer_sk "
    "JOIN dim_dates d ON s.order_date_sk = d.date_sk WHERE d.year = 2017 GROUP BY 1)"
)
TOP_CUSTOMERS_BY_SPEND_SQL = _statement(
    "SELECT customer_id, customer_name, region, CAST(round(t, 2) AS DOUBLE) AS total_sales, "
    "CAST(row_number() OVER (ORDER BY t DESC, customer_id) AS INTEGER) AS position FROM ("
    f"SELECT c.customer_id, c.customer_name, c.region, sum({_dec('s.sales')}) AS t FROM fact_sales s "
    "JOIN dim_customers c ON s.customer_sk = c.customer_sk GROUP BY 1, 2, 3) QUALIFY position <= 10"
)
TOP_PRODUCTS_IN_WEST_SQL = _statement(
    "SELECT product_id, product_name, CAST(round(t, 2) AS DOUBLE) AS total_sales, "
    "CAST(row_number() OVER (ORDER BY t DESC, product_id) AS INTEGER) AS position FROM ("
    f"SELECT p.product_id, min(p.product_name) AS product_name, sum({_dec('s.sales')}) AS t FROM fact_sales s "
    "JOIN dim_customers c ON s.customer_sk = c.customer_sk JOIN dim_products p ON s.product_sk = p.product_sk "
    "WHERE c.region = 'West' GROUP BY 1) QUALIFY position <= 5"
)
TOP_REFUND_CUSTOMERS_SQL = _statement(
    "SELECT customer_name, region, CAST(round(t, 2) AS DOUBLE) AS total_refund, "
    "CAST(row_number() OVER (ORDER BY t DESC, customer_name, region) AS INTEGER) AS position FROM ("
    f"SELECT c.customer_name, c.region, sum({_dec('r.refund_amount')}) AS t FROM fact_returns r "
    "JOIN dim_customers c ON r.customer_sk = c.customer_sk GROUP BY 1, 2) QUALIFY position <= 10"
)
VENDOR_RETURN_RANKING_SQL = _statement(
    "SELECT vendor_id, vendor_name, total_orders, return_order_count, return_rate_pct, "
    "CAST(row_number() OVER (ORDER BY return_rate_pct DESC, vendor_name, vendor_id) AS INTEGER) AS position "
    "FROM mv_return_rate_by_vendor"
)
TOP_RETURN_COST_PRODUCTS_SQL = _statement(
    "SELECT product_name, CAST(round(t, 2) AS DOUBLE) AS total_return_cost, "
    "CAST(row_number() OVER (ORDER BY t DESC NULLS LAST, product_name) AS INTEGER) AS position FROM ("
    f"SELECT p.product_name, sum({_dec('b.allocated_refund')}) AS t FROM bridge_return_products b "
    "JOIN dim_products p ON b.product_sk = p.product_sk GROUP BY 1) QUALIFY position <= 10"
)
SLOW_MOVERS_SQL = _statement(
    "SELECT product_id, product_name, brand, region, total_quantity, total_sales, "
    "CAST(row_number() OVER (ORDER BY total_quantity, product_id, region, product_name NULLS FIRST, brand NULLS FIRST) AS INTEGER) AS position "
    "FROM mv_slow_moving_products WHERE is_slow_moving"
)

REVENUE_KPIS_SQL = _statement(
    f"SELECT t.*, r.by_region, g.by_segment FROM (SELECT {_sum2('total_revenue')} AS grand_total_revenue, "
    f"{_sum2('total_profit')} AS grand_total_profit, CAST(sum(total_quantity) AS BIGINT) AS grand_total_units, "
    "CAST(sum(order_count) AS BIGINT) AS grand_total_orders FROM mv_monthly_revenue_by_region) t, "
    "(SELECT coalesce(list({'region': region, 'revenue': revenue, 'profit': profit} ORDER BY region), []) AS by_region FROM "
    f"(SELECT region, {_sum2('total_revenue')} AS revenue, {_sum2('total_profit')} AS profit FROM mv_monthly_revenue_by_region "
    "GROUP BY region)) r, "
    "(SELECT coalesce(list({'segment': segment, 'revenue': revenue, 'margin': margin} ORDER BY segment), []) AS by_segment FROM "
    f"(SELECT segment, {_sum2('total_revenue')} AS revenue, {_mean2('profit_margin_pct')} AS margin "
    "FROM mv_segment_profitability GROUP BY segment)) g"
)
VENDOR_KPIS_SQL = _statement(
    "SELECT vendor, CAST(round(s, 2) AS DOUBLE) AS total_sales, total_returns, total_refunded, "
    f"{_half_up('total_returns', 'greatest(s, 1)', 2, 100)} AS return_rate FROM ("
    f"SELECT vendor_name AS vendor, sum({_dec('total_sales')}) AS s, CAST(sum(return_count) AS BIGINT) AS total_returns, "
    f"{_sum2('total_allocated_refund')} AS total_refunded FROM mv_vendor_product_performance GROUP BY 1)"
)
INVENTORY_KPIS_SQL = _statement(
    f"SELECT count(*) AS total_product_region_combos, {_sum2('total_return_cost')} AS total_return_cost, "
    f"{_mean2('avg_return_cost')} AS avg_return_cost, (SELECT coalesce(list({{'product': product_name, 'region': region, "
    "'return_cost': total_return_cost, 'return_lines': return_line_count} ORDER BY total_return_cost DESC NULLS LAST, "
    "product_id, region), []) FROM (SELECT * FROM mv_product_return_impact ORDER BY total_return_cost DESC NULLS LAST, "
    "product_id, region LIMIT 5)) AS top_5_return_cost_products FROM mv_product_return_impact"
)
_TEXT_BLOCK = (
    "json_type(e, '$.type') = 'VARCHAR' AND json_extract_string(e, '$.type') = 'text' "
    "AND json_type(e, '$.text') = 'VARCHAR'"
)
EXTRACT_ANSWERS_SQL = (
    "SELECT reply_id, CASE WHEN reply IS NULL THEN NULL "
    "WHEN json_valid(reply) AND json_type(reply) = 'ARRAY' THEN coalesce(json_extract_string("
    f"list_filter(CAST(json_extract(reply, '$[*]') AS JSON[]), lambda e: {_TEXT_BLOCK})[1], '$.text'), reply) "
    "ELSE reply END AS answer FROM model_replies"
)
PRODUCT_ROLLUP_SQL = _statement(
    f"SELECT product_id, {_sum2('total_sales')} AS total_sales, CAST(sum(total_quantity) AS BIGINT) AS total_quantity, "
    f"CAST(sum(order_count) AS BIGINT) AS total_orders, {_sum2('coalesce(total_profit, 0)')} AS total_profit, "
    "list_sort(list_distinct(list(region))) AS regions, bool_or(is_slow_moving) AS is_slow_anywhere "
    "FROM mv_slow_moving_products GROUP BY product_id"
)
KNN_SEARCH_SQL = (
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM ("
    "SELECT a.vec_id AS query_id, b.vec_id AS neighbor_id, "
    "list_reduce(list_transform(range(1, len(a.embedding) + 1), lambda i: "
    "(CAST(a.embedding[i] AS DOUBLE) - CAST(b.embedding[i] AS DOUBLE)) * (CAST(a.embedding[i] AS DOUBLE) - CAST(b.embedding[i] AS DOUBLE))), "
    "lambda x, y: x + y) AS distance, "
    "row_number() OVER (PARTITION BY a.vec_id ORDER BY distance, b.vec_id) AS rank "
    "FROM embeddings a JOIN embeddings b ON a.vec_id <> b.vec_id AND len(a.embedding) = len(b.embedding) "
    "WHERE a.embedding IS NOT NULL AND b.embedding IS NOT NULL "
    "AND NOT list_bool_or(list_transform(a.embedding, lambda x: x IS NULL)) "
    "AND NOT list_bool_or(list_transform(b.embedding, lambda x: x IS NULL))) WHERE rank <= 5"
)

SALES_BY_SHIP_MODE_SQL = _statement(
    "SELECT year, month, ship_mode, order_count, line_count, total_revenue, returned_order_count, "
    f"{_half_up('returned_order_count', 'order_count', 2, 100)} AS return_rate_pct FROM ("
    "SELECT CAST(year(s.order_date_key) AS INTEGER) AS year, CAST(month(s.order_date_key) AS INTEGER) AS month, s.ship_mode, "
    f"count(DISTINCT s.order_id) AS order_count, count(*) AS line_count, {_sum2('s.sales')} AS total_revenue, "
    "count(DISTINCT CASE WHEN r.order_id IS NOT NULL THEN s.order_id END) AS returned_order_count "
    "FROM fact_sales s LEFT JOIN (SELECT DISTINCT order_id FROM fact_returns) r ON s.order_id = r.order_id GROUP BY 1, 2, 3)"
)

#: Reference statement per job name.
REFERENCE_SQL: dict[str, str] = {
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "clean_returns": CLEAN_RETURNS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "clean_vendors": CLEAN_VENDORS_SQL,
    "rejected_records": REJECTED_RECORDS_SQL,
    "audit_log": AUDIT_LOG_SQL,
    "expectation_metrics": EXPECTATION_METRICS_SQL,
    "issue_summary": ISSUE_SUMMARY_SQL,
    "rejection_ranking": REJECTION_RANKING_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_vendors": DIM_VENDORS_SQL,
    "dim_dates": DIM_DATES_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_returns": FACT_RETURNS_SQL,
    "bridge_return_products": BRIDGE_RETURN_PRODUCTS_SQL,
    "return_allocation_check": RETURN_ALLOCATION_CHECK_SQL,
    "sales_star": SALES_STAR_SQL,
    "returns_star": RETURNS_STAR_SQL,
    "mv_revenue_by_region": MV_REVENUE_BY_REGION_SQL,
    "mv_return_rate_by_vendor": MV_RETURN_RATE_BY_VENDOR_SQL,
    "mv_slow_moving_products": MV_SLOW_MOVING_PRODUCTS_SQL,
    "mv_monthly_revenue_by_region": MV_MONTHLY_REVENUE_BY_REGION_SQL,
    "mv_segment_profitability": MV_SEGMENT_PROFITABILITY_SQL,
    "mv_customer_return_history": MV_CUSTOMER_RETURN_HISTORY_SQL,
    "mv_return_reason_analysis": MV_RETURN_REASON_ANALYSIS_SQL,
    "mv_vendor_product_performance": MV_VENDOR_PRODUCT_PERFORMANCE_SQL,
    "mv_product_return_impact": MV_PRODUCT_RETURN_IMPACT_SQL,
    "return_profiles": RETURN_PROFILES_SQL,
    "fraud_thresholds": FRAUD_THRESHOLDS_SQL,
    "return_anomaly_scores": RETURN_ANOMALY_SCORES_SQL,
    "flagged_customers": FLAGGED_CUSTOMERS_REPORT_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "revenue_by_region_for_year": REVENUE_BY_REGION_2017_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND_SQL,
    "top_products_in_region": TOP_PRODUCTS_IN_WEST_SQL,
    "top_refund_customers": TOP_REFUND_CUSTOMERS_SQL,
    "vendor_return_ranking": VENDOR_RETURN_RANKING_SQL,
    "top_return_cost_products": TOP_RETURN_COST_PRODUCTS_SQL,
    "slow_movers": SLOW_MOVERS_SQL,
    "slow_moving_products_approx": MV_SLOW_MOVING_PRODUCTS_SQL,
    "fraud_thresholds_approx": FRAUD_THRESHOLDS_SQL,
    "revenue_kpis": REVENUE_KPIS_SQL,
    "vendor_kpis": VENDOR_KPIS_SQL,
    "inventory_kpis": INVENTORY_KPIS_SQL,
    "extract_answers": EXTRACT_ANSWERS_SQL,
    "product_rollup": PRODUCT_ROLLUP_SQL,
    "knn_search": KNN_SEARCH_SQL,
    "sales_by_ship_mode": SALES_BY_SHIP_MODE_SQL,
}

#: Columns whose values are open (hash keys, run times): compare presence and type only.
OPEN_COLUMNS = {
    "customer_sk",
    "product_sk",
    "vendor_sk",
    "sales_sk",
    "return_sk",
    "rejected_at",
    "audit_timestamp",
    "generated_at",
}
