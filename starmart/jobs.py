"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds the tables by name (``sales_feed.parquet``, ``feed_files.parquet``,
``fact_sales.parquet`` and the ``dim_*.parquet`` tables).  Jobs that publish
tables write them under a new folder in the session's shared scratch folder
(``spark.checkpoint.dir``) and return a summary of what they wrote; the
``starmart.plans.pipelines`` functions take an explicit target instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics, approx, buyers, checks, enrich, identity, marts, models, pipelines, products, reads, recommendations, repurchase, retention, star as star_plans
from starmart.session import fresh_path, staged
from starmart.sources import clustered, csv_feed
from starmart.sources.tables import Star, read_star, read_table
from starmart.sources.versions import write_version
from starmart.streaming import feed as stream_jobs


def _star(spark: SparkSession, tables_dir: str) -> Star:
    return read_star(spark, tables_dir, cut=True)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_feed")


# ------------------------------------------------------------ feed to star


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned sales fact built from the raw feed."""
    return star_plans.sales_fact(_feed(spark, tables_dir))


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension built from the raw feed."""
    return star_plans.customer_dimension(_feed(spark, tables_dir))


def seller_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seller dimension built from the raw feed."""
    return star_plans.seller_dimension(_feed(spark, tables_dir))


def supplier_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier dimension built from the raw feed."""
    return star_plans.supplier_dimension(_feed(spark, tables_dir))


def store_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension built from the raw feed."""
    return star_plans.store_dimension(_feed(spark, tables_dir))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension built from the raw feed."""
    return star_plans.product_dimension(_feed(spark, tables_dir))


# ------------------------------------------------------------ star to marts


def product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_ratings(_star(spark, tables_dir))


def sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_calendar(read_table(spark, tables_dir, "fact_sales"))


def sales_with_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.sales_with_product(_star(spark, tables_dir))


def sales_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.sales_with_customer(_star(spark, tables_dir))


def sales_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.sales_with_store(_star(spark, tables_dir))


def sales_with_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.sales_with_supplier(_star(spark, tables_dir))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_sales(_star(spark, tables_dir))


def rated_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rated_product_sales(_star(spark, tables_dir))


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.category_sales(_star(spark, tables_dir))


def customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.customer_sales(_star(spark, tables_dir))


def customer_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.customer_country_sales(_star(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.monthly_sales(_star(spark, tables_dir))


def yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.yearly_sales(_star(spark, tables_dir))


def store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.store_sales(_star(spark, tables_dir))


def store_location_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.store_location_sales(_star(spark, tables_dir))


def supplier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.supplier_sales(_star(spark, tables_dir))


def supplier_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.supplier_country_sales(_star(spark, tables_dir))


def rating_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.rating_sales_correlation(_star(spark, tables_dir))


def _stored_mart(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    """Store a mart sorted by its key in a new folder and return the stored table."""
    target = fresh_path(spark, "mart")
    pipelines.publish_mart(mart, name, target)
    return pipelines.read_mart(spark, target, name)


def report_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_mart(spark, marts.report_products(_star(spark, tables_dir)), "report_products")


def report_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_mart(spark, marts.report_customers(_star(spark, tables_dir)), "report_customers")


def report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_mart(spark, marts.report_time(_star(spark, tables_dir)), "report_time")


def report_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_mart(spark, marts.report_stores(_star(spark, tables_dir)), "report_stores")


def report_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_mart(spark, marts.report_suppliers(_star(spark, tables_dir)), "report_suppliers")


def report_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_mart(spark, marts.report_quality(_star(spark, tables_dir)), "report_quality")


# ------------------------------------------------------------ reads


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.top_products(_star(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.top_customers(_star(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.monthly_trend(_star(spark, tables_dir))


def top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.top_stores(_star(spark, tables_dir))


def top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.top_suppliers(_star(spark, tables_dir))


def top_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.top_rated_products(_star(spark, tables_dir))


def top_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reads.top_product_units(_star(spark, tables_dir))


# ------------------------------------------------------------ checks


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.raw_row_count(_feed(spark, tables_dir))


def star_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.star_row_counts(read_star(spark, tables_dir, cut=False))


def feed_bad_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.feed_bad_dates(_feed(spark, tables_dir))


def feed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.feed_column_profile(_feed(spark, tables_dir))


def feed_duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.feed_duplicate_summary(_feed(spark, tables_dir))


def feed_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row problems of the feed; flagged rows go to a quarantine table in the scratch folder."""
    return checks.feed_row_validation(_feed(spark, tables_dir), fresh_path(spark, "feed_quarantine"))


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.dimension_key_conflicts(_feed(spark, tables_dir))


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.fact_orphan_keys(read_star(spark, tables_dir, cut=False))


def mart_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = pipelines.share_scans(_star(spark, tables_dir))
    return checks.mart_revenue_reconciliation(star, marts.build_marts(star))


def mart_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.mart_contract(marts.build_marts(pipelines.share_scans(_star(spark, tables_dir))))


# ------------------------------------------------------------ further reports


def seller_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.seller_sales(_star(spark, tables_dir))


def category_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.category_monthly_sales(_star(spark, tables_dir))


def store_country_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.store_country_category_sales(_star(spark, tables_dir))


def pet_type_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pet_type_category_sales(_star(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_products_per_category(_star(spark, tables_dir))


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_customers_per_country(_star(spark, tables_dir))


def yearly_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.yearly_top_products(_star(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_cohorts(_star(spark, tables_dir))


def product_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_category_share(_star(spark, tables_dir))


def supplier_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.supplier_product_mix(_star(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_active_customers(_star(spark, tables_dir))


def store_monthly_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.store_monthly_revenue_change(_star(spark, tables_dir))


def rating_band_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rating_band_sales(_star(spark, tables_dir))


def units_rating_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.units_rating_regression(_star(spark, tables_dir))


# ------------------------------------------------------------ publishing


def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star built from the feed to a new folder; rows per written table."""
    return pipelines.star_build(_feed(spark, tables_dir), fresh_path(spark, "star"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star built from the feed; feed rows read and rows written per table."""
    return pipelines.load_audit(_feed(spark, tables_dir), fresh_path(spark, "star"))


def report_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six sorted marts to a new folder; rows per mart."""
    return pipelines.report_build(_star(spark, tables_dir), fresh_path(spark, "marts"))


def mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the marts twice to one folder; rows and revenue per mart after the second run."""
    return pipelines.mart_refresh(_star(spark, tables_dir), fresh_path(spark, "marts"))


def mart_sorted_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the marts sorted by their keys and verify the stored order."""
    return pipelines.mart_sorted_write(_star(spark, tables_dir), fresh_path(spark, "marts"))


def fact_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact partitioned by year and month; rows per stored partition."""
    fact = read_table(spark, tables_dir, "fact_sales")
    return pipelines.fact_partitioned_write(fact, fresh_path(spark, "fact_by_month"))


def dim_customer_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the customers of the feed into a working copy of the stored customer dimension."""
    target = fresh_path(spark, "dim_customer")
    write_version(read_table(spark, tables_dir, "dim_customer"), target, 0)
    return pipelines.dim_customer_merge(target, _feed(spark, tables_dir))


def mart_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the feed as a batch to a working copy of the stored star and republish the marts."""
    root = fresh_path(spark, "star")
    pipelines.copy_star(read_star(spark, tables_dir, cut=False), root)
    return pipelines.mart_incremental_refresh(root, _feed(spark, tables_dir))


# ------------------------------------------------------------ CSV export files


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw rows of the accepted export files."""
    return csv_feed.csv_ingest(read_table(spark, tables_dir, "feed_files"))


def feed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: records, bad records and status; rejected files go to a quarantine folder."""
    parsed = staged(csv_feed.parse_files(read_table(spark, tables_dir, "feed_files")), "parsed-files")
    target = fresh_path(spark, "file_quarantine")
    csv_feed.write_quarantine(parsed, target)
    return csv_feed.file_validation(parsed)


# ------------------------------------------------------------ streams


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw feed into a raw table exactly once; the raw table after the stream."""
    out, cp = _stream_dirs(spark, "raw_stream")
    stream_jobs.ingest_feed(stream_jobs.table_stream(spark, tables_dir, "sales_feed"), out, cp)
    return stream_jobs.read_raw(spark, out)


def stream_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, count and units kept up to date over the sales stream."""
    out, cp = _stream_dirs(spark, "monthly_stream")
    stream_jobs.stream_monthly_sales(stream_jobs.table_stream(spark, tables_dir, "fact_sales"), out, cp)
    return stream_jobs.read_monthly_sales(spark, out)


def stream_daily_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and count per store kept up to date over the sales stream."""
    out, cp = _stream_dirs(spark, "daily_store_stream")
    stream_jobs.stream_daily_store_revenue(stream_jobs.table_stream(spark, tables_dir, "fact_sales"), out, cp)
    return stream_jobs.read_daily_store_revenue(spark, out)


def stream_late_sales_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalised daily store revenue under a 30-day event-time watermark."""
    out, cp = _stream_dirs(spark, "watermark_stream")
    stream_jobs.stream_late_sales_watermark(stream_jobs.table_stream(spark, tables_dir, "fact_sales"), out, cp)
    return spark.read.parquet(out)


def stream_dim_customer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension maintained from the streaming feed."""
    out, cp = _stream_dirs(spark, "dim_customer_stream")
    stream_jobs.stream_dim_customer_upsert(stream_jobs.table_stream(spark, tables_dir, "sales_feed"), out, cp)
    return stream_jobs.read_dim_customer(spark, out)


def stream_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live top ten products by units after the whole sales stream."""
    out, cp = _stream_dirs(spark, "top_products_stream")
    stream_jobs.stream_top_products(stream_jobs.table_stream(spark, tables_dir, "fact_sales"), out, cp)
    return stream_jobs.read_top_products(spark, out)


def feed_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export files incrementally, once per file name; status and rows per name."""
    root, cp = _stream_dirs(spark, "file_load")
    stream_jobs.incremental_file_load(stream_jobs.table_stream(spark, tables_dir, "feed_files"), root, cp)
    return stream_jobs.read_file_ledger(spark, root)


# ------------------------------------------------------------ estimates and models


def approx_country_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_country_customers(_star(spark, tables_dir))


def approx_check_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_check_quantiles(_star(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(_star(spark, tables_dir))


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_identity_resolution(_feed(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segments(_star(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(_star(spark, tables_dir))


def feed_to_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files to raw table, star and marts in one restartable run; rows per stored table."""
    return pipelines.feed_to_marts(read_table(spark, tables_dir, "feed_files"), fresh_path(spark, "flow"))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_lifetime_summary(_star(spark, tables_dir))


def store_weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.store_weekday_sales(_star(spark, tables_dir))


def sourcing_country_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sourcing_country_flows(_star(spark, tables_dir))


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_repeat_rate(_star(spark, tables_dir))


def product_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of every product in the feed, with the dates on which each was valid."""
    return products.product_dimension_history(_feed(spark, tables_dir))


def product_stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days each product's stock lasts at its recent rate of sale."""
    return products.product_stock_cover(_feed(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products whose buyers overlap most with each product's own."""
    return recommendations.product_recommendations(read_table(spark, tables_dir, "fact_sales"))


def sales_with_product_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale of the feed with its product's attributes as they were on the day of sale."""
    feed = _feed(spark, tables_dir)
    return products.sales_with_product_version(star_plans.sales_fact(feed), products.product_dimension_history(feed))


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products classed by their part in revenue."""
    return products.product_abc_classes(read_table(spark, tables_dir, "fact_sales"))


def product_sales_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How product attributes go with units sold, by rank correlation."""
    return products.product_sales_drivers(_star(spark, tables_dir))


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of buyers per country and day, and report the last 30 days for each day from them."""
    return buyers.rolling_active_customers(staged(buyers.daily_buyers(_star(spark, tables_dir)), "daily-buyers"))


def fact_clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact for filters by date, store and product; how many files each filter reads."""
    target, filters = fresh_path(spark, "fact_clustered"), ["sale_date", "store_email", "product_name"]
    clustered.write_clustered(read_table(spark, tables_dir, "fact_sales"), target, filters)
    return clustered.files_read(spark, target, filters)


def dimension_batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension members that the feed would add or change."""
    return pipelines.dimension_batch_preview(_star(spark, tables_dir), _feed(spark, tables_dir))


def customer_data_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact and the customers without the personal data of customers inactive for three years."""
    fact, customers = (read_table(spark, tables_dir, name) for name in ("fact_sales", "dim_customer"))
    return retention.apply_retention(fact, customers, fresh_path(spark, "retained"))


def customer_repurchase_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each customer was to buy in the last 90 days, and whether they did."""
    return repurchase.repurchase_scores(read_table(spark, tables_dir, "fact_sales"))
