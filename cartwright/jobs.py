"""Runnable jobs: one function per published table or report.

Each job takes a Spark session and the folder holding the raw feeds (one
Parquet dataset per table), builds what it needs from the raw tables and
returns the result as a DataFrame. Jobs whose product is a stored table write
it below the session's shared workspace and return a scan of the written copy.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright import AS_OF, schemas
from cartwright.functions import midnight_utc
from cartwright.operators import (
    baskets,
    check_runs,
    dashboard,
    erasure,
    history,
    identity,
    incremental,
    ingest,
    modeling,
    quality,
    reports,
    restatements,
    segments,
    sketches,
)
from cartwright.plans import history as hist_plan
from cartwright.plans import incremental as incr_plan
from cartwright.plans import release, warehouse
from cartwright.plans.models import WarehouseModels
from cartwright.sources import csv, landing
from cartwright.sources.store import VersionedTable, write_table
from cartwright.sources.tables import RawTables
from cartwright.streaming import feeds
from cartwright.streaming import ingest as stream_ingest
from cartwright.streaming import report as report_stream
from cartwright.streaming.shop_feed import ShopFeed
from cartwright.workspace import bounded_tasks, new_workspace, stored_copy


def models(spark: SparkSession, data_dir: str, as_of: date = AS_OF, shared_staging: bool = False) -> WarehouseModels:
    """The model graph over the raw feeds in ``data_dir``.

    ``shared_staging`` is for jobs that build several models from the same
    staged feeds: the current orders and lines are stored once instead
    of being reduced from the raw feeds for every model.
    """
    return WarehouseModels.from_raw(RawTables(spark, data_dir), as_of, store_staging=shared_staging)


# Staging -------------------------------------------------------------------


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current order headers without test and sample orders."""
    return models(spark, data_dir).stg_orders


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer master with account age at the reporting date."""
    return models(spark, data_dir).stg_customers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue with euro price and price tier."""
    return models(spark, data_dir).stg_products


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines with euro price and exact line total."""
    return models(spark, data_dir).stg_order_items


# Intermediate models ---------------------------------------------------------


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines joined to their cleaned order and catalogue row."""
    return models(spark, data_dir).order_items_enriched


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order revenue, units and line count of its current lines."""
    return models(spark, data_dir).order_totals


def customer_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer order history: counts, revenue, mean, dates, recency."""
    return models(spark, data_dir).customer_orders_summary


def product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product line count, units sold and last order date."""
    return models(spark, data_dir).product_activity


# Facts and dimensions (stored) ---------------------------------------------------


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, f"{new_workspace(spark, name)}/{name}")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact in full, replacing any previous build, and return it."""
    return _stored(spark, models(spark, data_dir).fct_orders, "fct_orders")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the order line fact."""
    return _stored(spark, models(spark, data_dir).fct_order_items, "fct_order_items")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer dimension."""
    return _stored(spark, models(spark, data_dir).dim_customers, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the product dimension."""
    return _stored(spark, models(spark, data_dir).dim_products, "dim_products")


# Reports -----------------------------------------------------------------------


def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the daily revenue table; read back in report order."""
    stored = _stored(spark, models(spark, data_dir).daily_revenue, "rpt_daily_revenue")
    return reports.daily_revenue_report_order(stored)


def monthly_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per region and month with order, unit and customer counts."""
    return models(spark, data_dir).monthly_region_revenue


def region_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change per region."""
    return reports.region_mom_growth(models(spark, data_dir).monthly_region_revenue)


def region_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense revenue rank of regions within each month."""
    return reports.region_monthly_rank(models(spark, data_dir).monthly_region_revenue)


def revenue_by_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional analysis from the raw feeds in one job."""
    return reports.revenue_by_region(models(spark, data_dir).monthly_region_revenue)


# Dashboard -----------------------------------------------------------------------

DASHBOARD_START = date(2025, 1, 1)
DASHBOARD_END = date(2025, 12, 31)
DASHBOARD_REGIONS = ("Valdemora", "Costa Serena", "Bahía Dorada")
"""Default dashboard filter: the 2025 calendar year in three regions."""


def orders_enriched_frame(m: WarehouseModels) -> DataFrame:
    """The reporting table as a lazy DataFrame."""
    return m.orders_enriched


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the one-row-per-order reporting table."""
    with bounded_tasks(spark, data_dir):
        return _stored(spark, orders_enriched_frame(models(spark, data_dir, shared_staging=True)), "orders_enriched")


def filtered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting orders of the default dashboard filter."""
    return dashboard.filter_orders(
        orders_enriched_frame(models(spark, data_dir)),
        DASHBOARD_START,
        DASHBOARD_END,
        DASHBOARD_REGIONS,
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the filtered orders."""
    return dashboard.kpis(filtered_orders(spark, data_dir))


def revenue_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue per calendar month."""
    return dashboard.revenue_over_time(orders_enriched_frame(models(spark, data_dir)))


def orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per region, largest first."""
    return dashboard.orders_by_region(orders_enriched_frame(models(spark, data_dir)))


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per customer segment with shares."""
    return dashboard.segment_breakdown(orders_enriched_frame(models(spark, data_dir)))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per status with shares."""
    return dashboard.status_distribution(orders_enriched_frame(models(spark, data_dir)))


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date bounds and sorted regions for the dashboard filter."""
    return dashboard.filter_domain(orders_enriched_frame(models(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with most order revenue, ascending."""
    return dashboard.top_categories(orders_enriched_frame(models(spark, data_dir)))


def enriched_orders_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reporting table as headed CSV and read it back with declared types."""
    path = f"{new_workspace(spark, 'orders_enriched_csv')}/orders_enriched"
    with bounded_tasks(spark, data_dir):
        csv.write_csv(orders_enriched_frame(models(spark, data_dir, shared_staging=True)), path)
    return csv.read_csv(spark, path, schemas.ORDERS_ENRICHED)


# Quality checks --------------------------------------------------------------------

ACCEPTED_VALUES = {
    ("raw_orders", "status"): ["completed", "pending", "cancelled", "refunded"],
    ("raw_customers", "country"): ["ES", "FR", "DE", "PT", "IT"],
    ("raw_customers", "preferred_language"): ["es", "en", "fr"],
    ("raw_products", "category"): ["Electronics", "Clothing", "Home", "Sports", "Books"],
}
"""Accepted values of the raw domain columns, compared exactly."""

UNIQUE_KEYS = [
    ("raw_orders", "order_id"),
    ("raw_customers", "customer_id"),
    ("raw_customers", "email"),
    ("raw_products", "product_id"),
    ("raw_order_items", "order_item_id"),
]
"""Raw columns whose non-null values must be unique."""

LOAD_TIME_COLUMN = "ingested_at"


def _labelled(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], *df.columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated non-null raw keys and customer emails, one row per value."""
    raw = RawTables(spark, data_dir)
    return _union(
        [
            _labelled(quality.duplicated_values(getattr(raw, t), c), table_name=t, column_name=c)
            for t, c in UNIQUE_KEYS
        ]
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every raw column except the load time; passing columns listed too."""
    raw = RawTables(spark, data_dir)
    frames = []
    for t, schema in schemas.RAW_TABLES.items():
        cols = [f.name for f in schema.fields if f.name != LOAD_TIME_COLUMN]
        frames.append(_labelled(quality.null_counts(getattr(raw, t), cols), table_name=t))
    return _union(frames)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw domain values outside their accepted lists, one row per value."""
    raw = RawTables(spark, data_dir)
    return _union(
        [
            _labelled(quality.rejected_values(getattr(raw, t), c, values), table_name=t, column_name=c)
            for (t, c), values in ACCEPTED_VALUES.items()
        ]
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a parent row in the facts and dimensions they point to."""
    m = models(spark, data_dir, shared_staging=True)
    links = [
        ("fct_orders.customer_id", m.fct_orders, "customer_id", m.dim_customers, "customer_id"),
        ("fct_order_items.order_id", m.fct_order_items, "order_id", m.fct_orders, "order_id"),
        ("fct_order_items.customer_id", m.fct_order_items, "customer_id", m.dim_customers, "customer_id"),
        ("fct_order_items.product_id", m.fct_order_items, "product_id", m.dim_products, "product_id"),
    ]
    return _union(
        [
            _labelled(quality.orphan_keys(child, col, parent, field), relationship=name)
            for name, child, col, parent, field in links
        ]
    )


def check_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact rows with a negative total."""
    return quality.amount_range_violations(models(spark, data_dir).fct_orders)


def check_no_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders dated after the reporting date."""
    return quality.no_future_dates(models(spark, data_dir).fct_orders)


def check_order_dates_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders dated in the future or before the 2020 floor."""
    return quality.order_dates_valid(models(spark, data_dir).fct_orders)


def check_positive_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line fact rows with zero or negative quantity."""
    return quality.positive_quantities(models(spark, data_dir).fct_order_items)


def check_revenue_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total differs from their line facts by more than a cent."""
    m = models(spark, data_dir, shared_staging=True)
    return quality.revenue_consistency(m.fct_orders, m.fct_order_items)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest raw order date against the warn and error limits."""
    return quality.source_freshness(RawTables(spark, data_dir).raw_orders.select("order_date"))


def dataset_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw table with a readable label."""
    raw = RawTables(spark, data_dir)
    frames = []
    for t in schemas.RAW_TABLES:
        df = getattr(raw, t)
        label = F.initcap(F.regexp_replace(F.regexp_replace(F.lit(t), "^raw_", ""), "_", " "))
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                label.alias("dataset"), "rows", F.lit(len(df.columns)).alias("columns")
            )
        )
    return _union(frames)


def column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent nulls per raw column, for columns with any, descending within each table."""
    raw = RawTables(spark, data_dir)
    frames = [_labelled(quality.null_rates(getattr(raw, t)), table_name=t) for t in schemas.RAW_TABLES]
    return _union(frames).orderBy("table_name", F.col("null_rate_pct").desc())


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts between the raw tables; a null child key is an orphan."""
    raw = RawTables(spark, data_dir)
    checks = [
        ("orders_to_customers", raw.raw_orders, "customer_id", raw.raw_customers, "customer_id"),
        ("order_items_to_orders", raw.raw_order_items, "order_id", raw.raw_orders, "order_id"),
        ("order_items_to_products", raw.raw_order_items, "product_id", raw.raw_products, "product_id"),
    ]
    frames = [
        quality.orphan_row_count(child, col, parent, field).select(
            F.lit(name).alias("check"),
            "orphaned",
            F.when(F.col("orphaned") == 0, F.lit("OK")).otherwise(F.lit("ISSUE")).alias("status"),
        )
        for name, child, col, parent, field in checks
    ]
    return _union(frames)


# Stored test runs -------------------------------------------------------------------


def read_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check result of every stored run."""
    return check_runs.read_check_results(RawTables(spark, data_dir).check_runs)


def check_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: checks, passes, failures and pass percentage."""
    return check_runs.check_summary(RawTables(spark, data_dir).check_runs)


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing checks of the latest run."""
    return check_runs.failed_checks(RawTables(spark, data_dir).check_runs)


def check_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per check: runs, failures, errors and the latest status."""
    return check_runs.status_history(read_check_results(spark, data_dir))


# API batch ingestion ----------------------------------------------------------------


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.distinct_batches(RawTables(spark, data_dir).api_batches)


def users_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows from the users of every landed batch."""
    return ingest.users_to_customers(_batches(spark, data_dir))


def carts_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order per cart of every landed batch."""
    return ingest.carts_to_orders(_batches(spark, data_dir))


def carts_to_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One order line per cart product entry."""
    return ingest.carts_to_order_items(_batches(spark, data_dir))


def carts_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per landed batch."""
    return ingest.carts_to_products(_batches(spark, data_dir))


def pack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document row per batch."""
    return ingest.pack_batches(_batches(spark, data_dir))


def landed_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each packed batch as a JSON document and read the landing back."""
    landing_dir = f"{new_workspace(spark, 'landing')}/batches"
    landing.write_batches(ingest.pack_batches(_batches(spark, data_dir)), landing_dir)
    return landing.read_batches(spark, landing_dir, schemas.LANDED_BATCH)


def payload_ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the counts a load would write; writes nothing."""
    return ingest.batch_summary(_batches(spark, data_dir))


def load_batches_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch customers into the master and publish a new version."""
    rows = ingest.users_to_customers(_batches(spark, data_dir), with_position=True)
    updates = ingest.latest_by_batch(rows, "customer_id", F.col("user_pos")).drop("user_pos")
    merged = ingest.upsert_rows(RawTables(spark, data_dir).raw_customers, updates, "customer_id")
    with bounded_tasks(spark, data_dir):
        return VersionedTable(spark, f"{new_workspace(spark, 'customers')}/raw_customers").publish(merged)


def load_batches_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch products into the catalogue and publish a new version."""
    updates = ingest.latest_by_batch(ingest.carts_to_products(_batches(spark, data_dir)), "product_id")
    merged = ingest.upsert_rows(RawTables(spark, data_dir).raw_products, updates, "product_id")
    with bounded_tasks(spark, data_dir):
        return VersionedTable(spark, f"{new_workspace(spark, 'products')}/raw_products").publish(merged)


def load_batches_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the orders of all batches into the order feed and publish a new version."""
    updates = ingest.latest_by_batch(ingest.with_load_time(ingest.carts_to_orders(_batches(spark, data_dir))), "order_id")
    merged = ingest.upsert_rows(RawTables(spark, data_dir).raw_orders, updates, "order_id")
    with bounded_tasks(spark, data_dir):
        return VersionedTable(spark, f"{new_workspace(spark, 'orders')}/raw_orders").publish(merged)


def load_batches_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order lines of all batches into the line feed and publish a new version."""
    updates = ingest.latest_by_batch(ingest.with_load_time(ingest.carts_to_order_items(_batches(spark, data_dir))), "order_item_id")
    merged = ingest.upsert_rows(RawTables(spark, data_dir).raw_order_items, updates, "order_item_id")
    with bounded_tasks(spark, data_dir):
        return VersionedTable(spark, f"{new_workspace(spark, 'order_items')}/raw_order_items").publish(merged)


# Incremental loads --------------------------------------------------------------

FIRST_LOAD_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)
"""Load time splitting the feeds into a first run and the rows a second run adds."""

FACT_COMPARED = ["customer_id", "order_date", "region", "status", "currency", "total_amount", "item_count", "line_item_count"]


def _first_run_models(spark: SparkSession, data_dir: str) -> WarehouseModels:
    raw = RawTables(spark, data_dir)
    return WarehouseModels(
        incr_plan.ingested_before(raw.raw_orders, FIRST_LOAD_CUTOFF),
        incr_plan.ingested_before(raw.raw_order_items, FIRST_LOAD_CUTOFF),
    )


def incremental_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders a second run reprocesses after a first run on the earlier rows."""
    target = _first_run_models(spark, data_dir).fct_orders
    return incremental.incremental_slice(models(spark, data_dir).stg_orders, target)


def merge_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the orders touched since the cutoff into the first-run fact; publish a new version."""
    raw = RawTables(spark, data_dir)
    table = VersionedTable(spark, f"{new_workspace(spark, 'merge')}/fct_orders")
    target = table.publish(_first_run_models(spark, data_dir).fct_orders)
    touched = incremental.changed_order_ids(raw.raw_orders, raw.raw_order_items, FIRST_LOAD_CUTOFF)
    updates = models(spark, data_dir).fct_orders.join(touched, "order_id", "left_semi")
    return incr_plan.merge_into(table, target, updates, "order_id")


def incremental_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental runs: the rows before the cutoff, then all rows."""
    raw = RawTables(spark, data_dir)
    table = VersionedTable(spark, f"{new_workspace(spark, 'incremental')}/fct_orders")
    incr_plan.load_order_fact(
        table,
        incr_plan.ingested_before(raw.raw_orders, FIRST_LOAD_CUTOFF),
        incr_plan.ingested_before(raw.raw_order_items, FIRST_LOAD_CUTOFF),
    )
    return incr_plan.load_order_fact(table, raw.raw_orders, raw.raw_order_items)


def incremental_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact a daily incremental schedule would hold after the last load day."""
    raw = RawTables(spark, data_dir)
    root = new_workspace(spark, "daily_replay")
    return incr_plan.replay_daily_schedule(spark, root, raw.raw_orders, raw.raw_order_items)


def missed_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose daily incremental result differs from a full rebuild."""
    full = models(spark, data_dir).fct_orders
    return incremental.fact_differences(full, incremental_daily_replay(spark, data_dir), FACT_COMPARED)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows loaded and how late or future-dated they were."""
    return incremental.late_arrival_profile(RawTables(spark, data_dir).raw_orders)


def late_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: what late and corrected lines change on days already reported."""
    m = models(spark, data_dir)
    return restatements.late_line_impact(m.raw_order_items, m.stg_orders, m.stg_products)


# Customer history ---------------------------------------------------------------


def customer_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history over the extracts, versioned on the signup date."""
    extracts = RawTables(spark, data_dir).customer_extracts
    return hist_plan.timestamp_history(spark, extracts, f"{new_workspace(spark, 'history')}/customers")


def customer_snapshot_check_cols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history that versions changes of name, email or country."""
    extracts = RawTables(spark, data_dir).customer_extracts
    return hist_plan.column_change_history(spark, extracts, f"{new_workspace(spark, 'history')}/customers")


def point_in_time_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's name, email and country as of the order date."""
    orders = models(spark, data_dir).fct_orders.select("order_id", "customer_id", "order_date", "total_amount")
    versions = customer_snapshot_check_cols(spark, data_dir)
    return history.point_in_time(orders, versions, midnight_utc("order_date"), ["customer_name", "email", "country"])


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's open version after the last extract."""
    return history.current_versions(customer_snapshot_check_cols(spark, data_dir))


# Streams ------------------------------------------------------------------------


def stream_order_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each order, kept from the order feed read as a stream."""
    return feeds.dedup_order_stream(spark, data_dir, new_workspace(spark, "stream_dedup"))


def stream_order_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact kept current from the order and line feeds read as streams."""
    return feeds.order_fact_stream(spark, data_dir, new_workspace(spark, "stream_fact"))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue report maintained from the order and line feeds read as streams."""
    raw_products = RawTables(spark, data_dir).raw_products
    return report_stream.daily_revenue_stream(spark, data_dir, new_workspace(spark, "stream_report"), raw_products)


def payload_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders ingested by streaming every landed API batch."""
    return stream_ingest.ingest_stream(spark, data_dir, new_workspace(spark, "stream_ingest"))


def shop_feed_to_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed shop batch into the raw tables and return the reporting table published last."""
    feed = ShopFeed(spark, new_workspace(spark, "shop_feed"), _raw_tables(spark, data_dir))
    feed.run(data_dir, available_now=True).awaitTermination()
    return feed.reporting_table()


# Approximate and predictive reports -----------------------------------------------


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per order date and region."""
    return sketches.approx_daily_unique_customers(models(spark, data_dir).fct_order_items)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of completed order totals per region."""
    return sketches.approx_order_value_percentiles(models(spark, data_dir).fct_orders)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of all units sold."""
    return sketches.top_products_by_units(models(spark, data_dir).fct_order_items)


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each customer placing no order in the 180 days after the reporting date."""
    m = models(spark, data_dir)
    fct = stored_copy(m.fct_orders, "fct_orders")
    model = modeling.fit_churn_model(fct, AS_OF)
    return modeling.churn_scores(model, fct, m.raw_customers, AS_OF)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue forecast per region for the 30 days after the reporting date."""
    daily = modeling.daily_completed_revenue(models(spark, data_dir).fct_order_items)
    return modeling.weekday_forecast(daily, AS_OF)


# Whole jobs ----------------------------------------------------------------------


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, data_dir)
    return {name: getattr(raw, name) for name in schemas.RAW_TABLES}


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw tables and write every built table in dependency order; list what was built."""
    tables = warehouse.build_warehouse(models(spark, data_dir, shared_staging=True), new_workspace(spark, "warehouse"))
    return warehouse.build_summary(tables)


def warehouse_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, run the 125 declared checks and store the run; return its results.

    The stored run is one JSON document in the test-run format the quality
    reports read (``read_check_results`` and friends).
    """
    root = new_workspace(spark, "warehouse")
    built = warehouse.build_warehouse(models(spark, data_dir, shared_staging=True), root)
    results = write_table(warehouse.run_test_suite({**_raw_tables(spark, data_dir), **built}), f"{root}/test_results")
    run_id = root.rsplit("/", 1)[-1]
    warehouse.as_check_run(results, run_id, datetime.combine(AS_OF, datetime.min.time(), timezone.utc)).write.json(
        f"{root}/test_runs/{run_id}"
    )
    return results


def raw_csv_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each raw table as headed CSV, read it back with the declared schema and compare."""
    root = new_workspace(spark, "raw_csv")
    frames = []
    for name, table in _raw_tables(spark, data_dir).items():
        path = f"{root}/{name}"
        csv.write_csv(table, path)
        back = csv.read_csv(spark, path, schemas.RAW_TABLES[name])
        written = table.agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table_name", F.lit(name))
        read = back.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
        changed = table.exceptAll(back).agg(F.count(F.lit(1)).alias("rows_changed")).withColumn("table_name", F.lit(name))
        frames.append(written.join(read, "table_name").join(changed, "table_name"))
    return _union(frames).select("table_name", "rows_written", "rows_read", "rows_changed")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting table, apply the default filter and store every figure and series."""
    root = new_workspace(spark, "dashboard")
    with bounded_tasks(spark, data_dir):
        enriched = write_table(orders_enriched_frame(models(spark, data_dir, shared_staging=True)), f"{root}/orders_enriched")
    filtered = dashboard.filter_orders(enriched, DASHBOARD_START, DASHBOARD_END, DASHBOARD_REGIONS)
    runs = RawTables(spark, data_dir).check_runs
    figures = {
        "kpis": dashboard.kpis(filtered),
        "revenue_over_time": dashboard.revenue_over_time(filtered),
        "orders_by_region": dashboard.orders_by_region(filtered),
        "segment_breakdown": dashboard.segment_breakdown(filtered),
        "status_distribution": dashboard.status_distribution(filtered),
        "top_categories": dashboard.top_categories(filtered),
        "filter_domain": dashboard.filter_domain(enriched),
        "check_summary": check_runs.check_summary(runs),
        "failed_checks": check_runs.failed_checks(runs),
        "dataset_volume": dataset_volume(spark, data_dir),
        "column_null_rates": column_null_rates(spark, data_dir),
        "referential_integrity": referential_integrity(spark, data_dir),
    }
    stored = {name: write_table(df, f"{root}/{name}") for name, df in figures.items()}
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("figure"), "rows")
            for name, df in stored.items()
        ]
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly first-purchase cohort that buys again in each later month."""
    return reports.cohort_retention(models(spark, data_dir).fct_orders)


# Customers across tables ------------------------------------------------------------


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that ever shared an email address, directly or through others."""
    raw = RawTables(spark, data_dir)
    users = raw.api_batches.select(F.explode("users").alias("u")).select(F.col("u.id").alias("customer_id"), "u.email")
    seen = [df.select("customer_id", "email") for df in (raw.raw_customers, raw.customer_extracts, users)]
    return identity.identity_groups(_union(seen))


def frequently_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often bought with each product."""
    return baskets.bought_together(stored_copy(models(spark, data_dir).fct_order_items.select("order_id", "product_id"), "bought"))


FIRST_SEGMENT_DATE = date(2023, 1, 1)
"""First report date of the segment history: the start of the order feed."""


def customer_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that moved from one recency segment to another, month by month."""
    m = models(spark, data_dir)
    return segments.segment_migration(m.stg_orders, m.raw_customers, FIRST_SEGMENT_DATE, AS_OF)


def deleted_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the customer master, the extracts and the batches without the personal data of deleted customers."""
    raw, root = RawTables(spark, data_dir), new_workspace(spark, "erasure")
    deleted = write_table(erasure.deleted_customers(raw.customer_extracts), f"{root}/deleted")
    write_table(erasure.erase_customers(raw.raw_customers, deleted), f"{root}/raw_customers")
    write_table(erasure.erase_customers(raw.customer_extracts, deleted), f"{root}/customer_extracts")
    return write_table(erasure.erase_users(raw.api_batches, deleted), f"{root}/api_batches")


# Releases ---------------------------------------------------------------------------

PREVIOUS_BUILD = datetime(2026, 6, 1, tzinfo=timezone.utc)
"""Load time up to which the feeds went into the build before this one."""


def warehouse_build_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added, removed and changed between the previous build and this one, per table and column."""
    raw = RawTables(spark, data_dir)
    feeds_before = [incr_plan.ingested_before(feed, PREVIOUS_BUILD) for feed in (raw.raw_orders, raw.raw_order_items)]
    return release.build_diff(models(spark, data_dir, shared_staging=True), WarehouseModels(*feeds_before, raw.raw_products, store_staging=True))


def publish_checked_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facts without orders that fail a check; return those orders with the reasons."""
    m, root = models(spark, data_dir), new_workspace(spark, "release")
    orders, items = (write_table(df, f"{root}/built/{name}") for name, df in (("fct_orders", m.fct_orders), ("fct_order_items", m.fct_order_items)))
    return release.publish_checked(orders, items, m.raw_customers, root)
