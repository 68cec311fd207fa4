"""Raw feed to star schema: the sales fact and five deduplicated dimensions.

Every dimension is a cleaned projection of the feed cut to one row per natural
key.  The surviving row of a key is the one with the lowest feed ``id``; rows
tied on ``id`` are ordered by their cleaned output columns, left to right,
ascending with NULLs last.  The fact keeps every feed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import parse_sale_date
from starmart.functions.text import clean_key, trim_spaces
from starmart.operators.dedup import keep_smallest
from starmart.sources.tables import Star


def _t(c: str) -> Column:
    return trim_spaces(c)


def _k(c: str) -> Column:
    return clean_key(c)


# Output column -> cleaned feed expression, in declared order.
CUSTOMER_COLUMNS = {
    "first_name": lambda: _t("customer_first_name"),
    "last_name": lambda: _t("customer_last_name"),
    "age": lambda: F.col("customer_age"),
    "email": lambda: _k("customer_email"),
    "country": lambda: _t("customer_country"),
    "postal_code": lambda: _t("customer_postal_code"),
    "pet_type": lambda: _k("customer_pet_type"),
    "pet_name": lambda: _t("customer_pet_name"),
    "pet_breed": lambda: _t("customer_pet_breed"),
}
SELLER_COLUMNS = {
    "first_name": lambda: _t("seller_first_name"),
    "last_name": lambda: _t("seller_last_name"),
    "email": lambda: _k("seller_email"),
    "country": lambda: _t("seller_country"),
    "postal_code": lambda: _t("seller_postal_code"),
}
SUPPLIER_COLUMNS = {
    "supplier_name": lambda: _t("supplier_name"),
    "contact_name": lambda: _t("supplier_contact"),
    "email": lambda: _k("supplier_email"),
    "phone": lambda: _t("supplier_phone"),
    "address": lambda: _t("supplier_address"),
    "city": lambda: _t("supplier_city"),
    "country": lambda: _t("supplier_country"),
}
STORE_COLUMNS = {
    "store_name": lambda: _t("store_name"),
    "location": lambda: _t("store_location"),
    "city": lambda: _t("store_city"),
    "state": lambda: _t("store_state"),
    "country": lambda: _t("store_country"),
    "phone": lambda: _t("store_phone"),
    "email": lambda: _k("store_email"),
}
PRODUCT_COLUMNS = {
    "product_name": lambda: _t("product_name"),
    "category": lambda: _t("product_category"),
    "brand": lambda: _t("product_brand"),
    "price": lambda: F.col("product_price"),
    "weight": lambda: F.col("product_weight"),
    "color": lambda: _t("product_color"),
    "size": lambda: _t("product_size"),
    "material": lambda: _t("product_material"),
    "rating": lambda: F.col("product_rating"),
    "reviews": lambda: F.col("product_reviews"),
    "pet_category": lambda: _t("pet_category"),
}

DIMENSIONS = {
    "dim_customer": CUSTOMER_COLUMNS,
    "dim_seller": SELLER_COLUMNS,
    "dim_supplier": SUPPLIER_COLUMNS,
    "dim_store": STORE_COLUMNS,
    "dim_product": PRODUCT_COLUMNS,
}

# Dimension name as used in reports about the feed.
DIMENSION_LABELS = {
    "dim_customer": "customer",
    "dim_seller": "seller",
    "dim_supplier": "supplier",
    "dim_store": "store",
    "dim_product": "product",
}


def cleaned_dimension_rows(raw: DataFrame, name: str) -> DataFrame:
    """The feed projected to a dimension's cleaned columns, one row per feed row, plus ``id``."""
    spec = DIMENSIONS[name]
    return raw.select(F.col("id").alias("_id"), *[expr().alias(c) for c, expr in spec.items()])


def build_dimension(raw: DataFrame, name: str) -> DataFrame:
    """One cleaned row per natural key, the survivor chosen by lowest id, then cleaned columns."""
    return survivors(cleaned_dimension_rows(raw, name), name)


def survivors(rows: DataFrame, name: str, rows_as: str | None = None) -> DataFrame:
    """The surviving row of each natural key among a dimension's cleaned rows; ``rows_as`` names a
    column for the number of rows it stands for."""
    cols = list(DIMENSIONS[name])
    return keep_smallest(rows, schemas.DIM_KEYS[name], ["_id", *cols], cols, rows_as)


def customer_dimension(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, "dim_customer")


def seller_dimension(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, "dim_seller")


def supplier_dimension(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, "dim_supplier")


def store_dimension(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, "dim_store")


def product_dimension(raw: DataFrame) -> DataFrame:
    return build_dimension(raw, "dim_product")


def sales_fact(raw: DataFrame) -> DataFrame:
    """One row per feed row: parsed date, cleaned emails, trimmed product key; no shuffle."""
    return raw.select(
        parse_sale_date("sale_date").alias("sale_date"),
        _k("customer_email").alias("customer_email"),
        _k("seller_email").alias("seller_email"),
        _t("product_name").alias("product_name"),
        _t("product_brand").alias("product_brand"),
        _k("store_email").alias("store_email"),
        _k("supplier_email").alias("supplier_email"),
        F.col("sale_quantity"),
        F.col("sale_total_price"),
    )


def star_from_feed(raw: DataFrame) -> Star:
    """The whole star, lazily, from a raw feed frame."""
    return Star(
        fact_sales=sales_fact(raw),
        **{name: build_dimension(raw, name) for name in DIMENSIONS},
    )
