"""The six retail entities: how each raw feed is harmonised and which rules it must pass.

Each recipe's ``harmonize`` keeps the raw text it parsed in ``_raw_*``
columns so quarantine snapshots can show what was sent. Rules run after
harmonising, and a null value fails every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import harmonize as H
from tillwise.operators.quality import EntityRecipe, flag_rules, holds, not_null, one_of, passing

# Alternative column names per field, in priority order.
CUSTOMER_ALIASES = {
    "customer_id": ["customer_id", "CustomerID", "cust_id", "customer_identifier"],
    "customer_name": ["customer_name", "full_name"],
    "customer_email": ["customer_email", "email_address"],
    "segment": ["segment", "customer_segment"],
}
TRANSACTION_ALIASES = {
    "order_id": ["order_id", "Order_id", "Order_ID"],
    "product_id": ["product_id", "Product_id", "Product_ID"],
    "sales": ["sales", "Sales"],
    "quantity": ["quantity", "Quantity"],
    "discount": ["discount", "Discount"],
}
RETURN_ALIASES = {
    "order_id": ["order_id", "OrderId"],
    "return_reason": ["return_reason", "reason"],
    "return_status": ["return_status", "status"],
    "refund_amount": ["refund_amount", "amount", "RefundAmount"],
    "return_date": ["return_date", "date_of_return", "ReturnDate"],
}

# Label synonyms. Keys of case-folded maps are written upper-case.
SEGMENT_SYNONYMS = {"CONS": "Consumer", "COSUMER": "Consumer", "CORP": "Corporate", "HO": "Home Office"}
REGION_SYNONYMS = {"W": "West", "S": "South"}
SHIP_MODE_SYNONYMS = {
    "1st Class": "First Class",
    "1st": "First Class",
    "2nd Class": "Second Class",
    "2nd": "Second Class",
    "Std Class": "Standard Class",
    "Std": "Standard Class",
}
RETURN_STATUS_SYNONYMS = {"APPRVD": "Approved", "PENDG": "Pending", "RJCTD": "Rejected"}

# Allowed values of the validated labels (case-sensitive).
SEGMENTS = ["Consumer", "Corporate", "Home Office"]
REGIONS = ["East", "West", "South", "Central", "North"]
SHIP_MODES = ["First Class", "Second Class", "Standard Class", "Same Day"]
ORDER_STATUSES = ["canceled", "created", "delivered", "invoiced", "processing", "shipped", "unavailable"]
RETURN_STATUSES = ["Approved", "Pending", "Rejected"]

# Accepted datetime layouts, tried in order.
ORDER_DATE_FORMATS = ["MM/dd/yyyy HH:mm", "yyyy-MM-dd HH:mm", "MM/dd/yyyy", "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss"]
RETURN_DATE_FORMATS = ["yyyy-MM-dd", "MM-dd-yyyy", "MM/dd/yyyy", "yyyy-MM-dd'T'HH:mm:ss"]

# Region 4's customer file names state before city while its values are city then state.
SWAPPED_CITY_STATE_FOLDERS = ["Region 4", "Region%204", "Region4"]

LINEAGE = ["_source_file", "_load_timestamp"]


def harmonize_customers(raw: DataFrame) -> DataFrame:
    swapped = H.swap_columns(
        raw, "city", "state", H.path_has_folder(F.col("_source_file"), SWAPPED_CITY_STATE_FOLDERS)
    )
    raw_segment = H.first_non_null(raw, CUSTOMER_ALIASES["segment"])
    return swapped.select(
        H.first_non_null(raw, CUSTOMER_ALIASES["customer_id"]).alias("customer_id"),
        H.first_non_null(raw, CUSTOMER_ALIASES["customer_name"]).alias("customer_name"),
        H.first_non_null(raw, CUSTOMER_ALIASES["customer_email"]).alias("customer_email"),
        H.standardize(raw_segment, SEGMENT_SYNONYMS, fold_case=True).alias("segment"),
        F.col("city"),
        F.col("state"),
        H.standardize(F.col("region"), REGION_SYNONYMS, fold_case=True).alias("region"),
        raw_segment.alias("_raw_segment"),
        F.col("region").alias("_raw_region"),
        *LINEAGE,
    )


def harmonize_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id"),
        F.col("customer_id"),
        F.col("vendor_id"),
        H.standardize(F.col("ship_mode"), SHIP_MODE_SYNONYMS, fold_case=False).alias("ship_mode"),
        F.lower(F.trim(F.col("order_status"))).alias("order_status"),
        H.to_timestamp_any(F.col("order_purchase_date"), ORDER_DATE_FORMATS).alias("order_purchase_date"),
        F.col("order_purchase_date").alias("_raw_order_date"),
        F.col("ship_mode").alias("_raw_ship_mode"),
        F.col("order_status").alias("_raw_order_status"),
        *LINEAGE,
    )


def harmonize_transactions(raw: DataFrame) -> DataFrame:
    sales_text = H.amount_text(H.first_non_null(raw, TRANSACTION_ALIASES["sales"]))
    quantity = H.first_non_null(raw, TRANSACTION_ALIASES["quantity"])
    discount = H.first_non_null(raw, TRANSACTION_ALIASES["discount"])
    return raw.select(
        H.first_non_null(raw, TRANSACTION_ALIASES["order_id"]).alias("order_id"),
        H.first_non_null(raw, TRANSACTION_ALIASES["product_id"]).alias("product_id"),
        sales_text.try_cast("double").alias("sales"),
        H.to_integer(quantity).alias("quantity"),
        H.to_fraction(discount).alias("discount"),
        F.col("profit").try_cast("double").alias("profit"),
        F.col("payment_type"),
        sales_text.alias("_raw_sales"),
        quantity.alias("_raw_quantity"),
        discount.alias("_raw_discount"),
        *LINEAGE,
    )


def harmonize_returns(raw: DataFrame) -> DataFrame:
    reason = H.first_non_null(raw, RETURN_ALIASES["return_reason"])
    status = H.first_non_null(raw, RETURN_ALIASES["return_status"])
    amount = H.first_non_null(raw, RETURN_ALIASES["refund_amount"])
    when = H.first_non_null(raw, RETURN_ALIASES["return_date"])
    return raw.select(
        H.first_non_null(raw, RETURN_ALIASES["order_id"]).alias("order_id"),
        H.replace_sentinel(F.trim(reason), "?", F.lit("Unknown")).alias("return_reason"),
        H.standardize(status, RETURN_STATUS_SYNONYMS, fold_case=True).alias("return_status"),
        F.when(amount == F.lit("?"), F.lit(None).cast("double")).otherwise(H.to_amount(amount)).alias("refund_amount"),
        H.to_timestamp_any(when, RETURN_DATE_FORMATS).alias("return_date"),
        reason.alias("_raw_return_reason"),
        status.alias("_raw_return_status"),
        amount.alias("_raw_refund_amount"),
        when.alias("_raw_return_date"),
        *LINEAGE,
    )


def harmonize_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("product_id"),
        F.trim(F.col("product_name")).alias("product_name"),
        F.trim(F.col("brand")).alias("brand"),
        F.trim(F.col("categories")).alias("category"),
        H.to_digits(F.col("upc")).alias("upc"),
        *LINEAGE,
    )


def harmonize_vendors(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.trim(F.col("vendor_id")).alias("vendor_id"),
        F.trim(F.col("vendor_name")).alias("vendor_name"),
        *LINEAGE,
    )


CUSTOMERS = EntityRecipe(
    entity="customers",
    raw_table="raw_customers",
    key="customer_id",
    harmonize=harmonize_customers,
    needs=("city", "state", "region"),
    rules=(
        not_null("customer_id_null", "customer_id"),
        not_null("customer_name_null", "customer_name"),
        one_of("invalid_segment", "segment", SEGMENTS),
        one_of("invalid_region", "region", REGIONS),
    ),
    columns=("customer_id", "customer_name", "customer_email", "segment", "city", "state", "region", *LINEAGE),
    snapshot=("customer_id", "customer_name", "customer_email", "segment", "region", "_raw_segment", "_raw_region"),
)

ORDERS = EntityRecipe(
    entity="orders",
    raw_table="raw_orders",
    key="order_id",
    harmonize=harmonize_orders,
    needs=("order_id", "customer_id", "vendor_id", "ship_mode", "order_status", "order_purchase_date"),
    rules=(
        not_null("order_id_null", "order_id"),
        not_null("customer_id_null", "customer_id"),
        one_of("invalid_ship_mode", "ship_mode", SHIP_MODES),
        one_of("invalid_order_status", "order_status", ORDER_STATUSES),
        holds("unparseable_date", "order_purchase_date", "parse_failure", lambda c: c.isNotNull()),
    ),
    columns=(
        "order_id",
        "customer_id",
        "vendor_id",
        "ship_mode",
        "order_status",
        "order_purchase_date",
        "_raw_order_date",
        *LINEAGE,
    ),
    snapshot=(
        "order_id",
        "customer_id",
        "vendor_id",
        "ship_mode",
        "order_status",
        "_raw_ship_mode",
        "_raw_order_status",
        "_raw_order_date",
    ),
)

TRANSACTIONS = EntityRecipe(
    entity="transactions",
    raw_table="raw_transactions",
    key="order_id",
    harmonize=harmonize_transactions,
    needs=("profit", "payment_type"),
    rules=(
        not_null("order_id_null", "order_id"),
        not_null("product_id_null", "product_id"),
        holds("negative_sales", "sales", "out_of_range", lambda c: c >= 0),
        holds("non_positive_quantity", "quantity", "out_of_range", lambda c: c > 0),
        holds("discount_out_of_range", "discount", "out_of_range", lambda c: (c >= 0) & (c <= 1)),
    ),
    columns=(
        "order_id",
        "product_id",
        "sales",
        "quantity",
        "discount",
        "profit",
        "payment_type",
        "_raw_sales",
        "_raw_quantity",
        "_raw_discount",
        *LINEAGE,
    ),
    snapshot=("order_id", "product_id", "sales", "quantity", "discount", "_raw_sales", "_raw_quantity", "_raw_discount"),
)

RETURNS = EntityRecipe(
    entity="returns",
    raw_table="raw_returns",
    key="order_id",
    harmonize=harmonize_returns,
    rules=(
        not_null("order_id_null", "order_id"),
        holds("negative_refund", "refund_amount", "out_of_range", lambda c: c >= 0),
        one_of("invalid_return_status", "return_status", RETURN_STATUSES),
        holds("invalid_return_reason", "return_reason", "invalid_value", lambda c: c != F.lit("Unknown")),
        holds("unparseable_return_date", "return_date", "parse_failure", lambda c: c.isNotNull()),
    ),
    columns=(
        "order_id",
        "return_reason",
        "return_status",
        "refund_amount",
        "return_date",
        "_raw_return_reason",
        "_raw_return_status",
        "_raw_refund_amount",
        "_raw_return_date",
        *LINEAGE,
    ),
    snapshot=(
        "order_id",
        "return_reason",
        "return_status",
        "refund_amount",
        "return_date",
        "_raw_return_reason",
        "_raw_return_status",
        "_raw_refund_amount",
        "_raw_return_date",
    ),
)

PRODUCTS = EntityRecipe(
    entity="products",
    raw_table="raw_products",
    key="product_id",
    harmonize=harmonize_products,
    needs=("product_id", "product_name", "brand", "categories", "upc"),
    rules=(not_null("product_id_null", "product_id"), not_null("product_name_null", "product_name")),
    columns=("product_id", "product_name", "brand", "category", "upc", *LINEAGE),
    snapshot=("product_id", "product_name"),
)

VENDORS = EntityRecipe(
    entity="vendors",
    raw_table="raw_vendors",
    key="vendor_id",
    harmonize=harmonize_vendors,
    needs=("vendor_id", "vendor_name"),
    rules=(not_null("vendor_id_null", "vendor_id"), not_null("vendor_name_null", "vendor_name")),
    columns=("vendor_id", "vendor_name", *LINEAGE),
    snapshot=("vendor_id", "vendor_name"),
)

#: All recipes, in the order reports list entities.
ENTITIES: tuple[EntityRecipe, ...] = (CUSTOMERS, ORDERS, TRANSACTIONS, RETURNS, PRODUCTS, VENDORS)
BY_NAME = {r.entity: r for r in ENTITIES}


def flagged(raw: DataFrame, recipe: EntityRecipe) -> DataFrame:
    """Harmonised rows with one failure flag per rule. Columns that no file has had so far are null."""
    return flag_rules(recipe.harmonize(H.with_missing(raw, recipe.needs)), recipe.rules)


def clean(raw: DataFrame, recipe: EntityRecipe) -> DataFrame:
    """Rows passing every rule, with the entity's clean columns."""
    return passing(flagged(raw, recipe)).select(*recipe.columns)


def clean_customers(raw: DataFrame) -> DataFrame:
    return clean(raw, CUSTOMERS)


def clean_orders(raw: DataFrame) -> DataFrame:
    return clean(raw, ORDERS)


def clean_transactions(raw: DataFrame) -> DataFrame:
    return clean(raw, TRANSACTIONS)


def clean_returns(raw: DataFrame) -> DataFrame:
    return clean(raw, RETURNS)


def clean_products(raw: DataFrame) -> DataFrame:
    return clean(raw, PRODUCTS)


def clean_vendors(raw: DataFrame) -> DataFrame:
    return clean(raw, VENDORS)
