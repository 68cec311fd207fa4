"""Declared schemas of the raw feed, the star schema and the six report marts.

Every table in the pipeline has a fixed schema: the raw feed is read with it
(never inferred), the star tables are projected to it, and the marts are
conformed to it before they are published.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)

# The 50 raw feed columns in their declared (file) order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", MONEY),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.StringType()),
    ("sale_customer_id", T.IntegerType()),
    ("sale_seller_id", T.IntegerType()),
    ("sale_product_id", T.IntegerType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", MONEY),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", MONEY),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", RATING),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.StringType()),
    ("product_expiry_date", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

RAW_SALES = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

FEED_FILES = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("body", T.StringType(), True)]
)


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S = T.StringType()

# Sales with the day on which they arrived.
SALE_ARRIVALS = _struct(
    [
        ("arrival_date", T.DateType()),
        ("sale_date", T.DateType()),
        ("store_email", S),
        ("sale_quantity", T.IntegerType()),
        ("sale_total_price", T.DecimalType(10, 2)),
    ]
)

FACT_SALES = _struct(
    [
        ("sale_date", T.DateType()),
        ("customer_email", S),
        ("seller_email", S),
        ("product_name", S),
        ("product_brand", S),
        ("store_email", S),
        ("supplier_email", S),
        ("sale_quantity", T.IntegerType()),
        ("sale_total_price", MONEY),
    ]
)

DIM_CUSTOMER = _struct(
    [
        ("first_name", S),
        ("last_name", S),
        ("age", T.IntegerType()),
        ("email", S),
        ("country", S),
        ("postal_code", S),
        ("pet_type", S),
        ("pet_name", S),
        ("pet_breed", S),
    ]
)

DIM_SELLER = _struct(
    [("first_name", S), ("last_name", S), ("email", S), ("country", S), ("postal_code", S)]
)

DIM_SUPPLIER = _struct(
    [
        ("supplier_name", S),
        ("contact_name", S),
        ("email", S),
        ("phone", S),
        ("address", S),
        ("city", S),
        ("country", S),
    ]
)

DIM_STORE = _struct(
    [
        ("store_name", S),
        ("location", S),
        ("city", S),
        ("state", S),
        ("country", S),
        ("phone", S),
        ("email", S),
    ]
)

DIM_PRODUCT = _struct(
    [
        ("product_name", S),
        ("category", S),
        ("brand", S),
        ("price", MONEY),
        ("weight", MONEY),
        ("color", S),
        ("size", S),
        ("material", S),
        ("rating", RATING),
        ("reviews", T.IntegerType()),
        ("pet_category", S),
    ]
)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": FACT_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "dim_supplier": DIM_SUPPLIER,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
}

# Natural keys of the dimensions.
DIM_KEYS: dict[str, list[str]] = {
    "dim_customer": ["email"],
    "dim_seller": ["email"],
    "dim_supplier": ["email"],
    "dim_store": ["email"],
    "dim_product": ["product_name", "brand"],
}

STAR_TABLES = ["fact_sales", "dim_customer", "dim_seller", "dim_supplier", "dim_store", "dim_product"]

L = T.LongType()
D = T.DoubleType()
I = T.IntegerType()

# Mart contracts: declared column order and Spark SQL types.
MART_CONTRACTS: dict[str, list[tuple[str, T.DataType]]] = {
    "report_products": [
        ("product_name", S),
        ("brand", S),
        ("category", S),
        ("total_units_sold", L),
        ("total_revenue", D),
        ("sales_count", L),
        ("avg_rating", D),
        ("reviews_count", L),
        ("category_total_revenue", D),
        ("category_total_units_sold", L),
        ("category_sales_count", L),
        ("product_sales_rank", L),
    ],
    "report_customers": [
        ("country", S),
        ("email", S),
        ("first_name", S),
        ("last_name", S),
        ("total_spent", D),
        ("orders_count", L),
        ("avg_check", D),
        ("country_unique_customers", L),
        ("country_total_revenue", D),
        ("country_avg_order_value", D),
        ("customer_spending_rank", L),
    ],
    "report_time": [
        ("year", I),
        ("month", I),
        ("period", S),
        ("total_revenue", D),
        ("sales_count", L),
        ("avg_order_value", D),
        ("total_units_sold", L),
        ("period_type", S),
        ("year_total_revenue", D),
        ("year_sales_count", L),
        ("year_avg_order_value", D),
        ("previous_period_revenue", D),
        ("revenue_diff_vs_previous_period", D),
        ("revenue_pct_diff_vs_previous_period", D),
    ],
    "report_stores": [
        ("city", S),
        ("country", S),
        ("email", S),
        ("store_name", S),
        ("total_revenue", D),
        ("sales_count", L),
        ("avg_check", D),
        ("location_total_revenue", D),
        ("location_sales_count", L),
        ("location_avg_check", D),
        ("store_revenue_rank", L),
    ],
    "report_suppliers": [
        ("country", S),
        ("email", S),
        ("supplier_name", S),
        ("total_revenue", D),
        ("sales_count", L),
        ("avg_product_price", D),
        ("country_total_revenue", D),
        ("country_sales_count", L),
        ("supplier_revenue_rank", L),
    ],
    "report_quality": [
        ("product_name", S),
        ("brand", S),
        ("category", S),
        ("total_units_sold", L),
        ("total_revenue", D),
        ("sales_count", L),
        ("avg_rating", D),
        ("reviews_count", L),
        ("rating_sales_correlation", D),
        ("rating_rank_desc", L),
        ("rating_rank_asc", L),
        ("reviews_rank", L),
    ],
}

MARTS = list(MART_CONTRACTS)

# The only mart columns declared nullable.
NULLABLE_MART_COLUMNS = {
    "previous_period_revenue",
    "revenue_diff_vs_previous_period",
    "revenue_pct_diff_vs_previous_period",
    "rating_sales_correlation",
}

# Storage order of each mart.
MART_SORT_KEYS: dict[str, list[str]] = {
    "report_products": ["product_sales_rank"],
    "report_customers": ["customer_spending_rank"],
    "report_time": ["year", "month"],
    "report_stores": ["store_revenue_rank"],
    "report_suppliers": ["supplier_revenue_rank"],
    "report_quality": ["rating_rank_desc"],
}

# Column holding each mart's revenue.
MART_REVENUE_COLUMN: dict[str, str] = {
    "report_products": "total_revenue",
    "report_customers": "total_spent",
    "report_time": "total_revenue",
    "report_stores": "total_revenue",
    "report_suppliers": "total_revenue",
    "report_quality": "total_revenue",
}


def mart_schema(name: str) -> T.StructType:
    """The declared schema of a mart, every column nullable (NULLs are reported, not removed)."""
    return _struct(MART_CONTRACTS[name])
