"""The daily revenue report kept current from the order and line feed streams.

Distinct counts do not add up, so the report is maintained by a chain of
streaming queries that turns every change into additive deltas, each step
keeping only per-key state in Spark's state store and handing its output to
the next through the exactly-once file sink:

1. line versions become signed per-(order, product) deltas (shared with the
   order-fact stream); a static join adds the product's category;
2. per order, the latest cleaned header and per-category sums are kept, and
   each change emits the order's signed contribution to its report groups
   (an order that moves day, region or status retracts its old groups);
3. per (group, customer), the number of the customer's orders in the group is
   kept, emitting +1 / -1 only when the customer enters or leaves the group;
4. per group, all deltas are summed and changed report rows appended to a
   change log.

The Python steps keep the state of many keys together (see ``shares``); a
micro-batch touches the shares its changes fall into, never the report itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright import schemas
from cartwright.functions import cents_to_euros, clean_lower, clean_text
from cartwright.operators.staging import EXCLUDED_STATUSES, stg_products
from cartwright.sources.store import VersionedTable
from cartwright.streaming.changelog import EPOCH, ChangeLog
from cartwright.streaming.feeds import LINE_DELTA, _run, feed_stream, line_delta_stream
from cartwright.streaming.shares import newer_rows, packed, share_of, summed, unpacked

GROUP = ["report_date", "region", "product_category", "order_year", "order_month"]
PLACE = ["has_date", "day", "region", "product_category"]
"""A report group as the Python steps see it: the date as days since 1970, zero-filled and flagged."""
PLACE_SCHEMA = "has_date boolean, day int, region string, product_category string"
CUSTOMER = ["has_customer", "customer_id"]
FIGURES = ["orders_delta", "items_delta", "items_known_delta", "completed_cents_delta", "all_cents_delta", "all_known_delta"]
CONTRIBUTION = f"{PLACE_SCHEMA}, has_customer boolean, customer_id long, " + ", ".join(f"{c} long" for c in FIGURES)
ORDER_STATE = "headers binary, sums binary"
PRESENCE_STATE = "orders binary"
PRESENCE = f"{PLACE_SCHEMA}, customers_delta long"

HEADER_FIELDS = [
    ("ts", "long"),
    ("valid", "boolean"),
    ("completed", "boolean"),
    ("has_date", "boolean"),
    ("day", "int"),
    ("region", "string"),
    ("has_customer", "boolean"),
    ("customer_id", "long"),
]
SUMS = ["line_delta", "quantity_delta", "quantity_known_delta", "cents_delta", "cents_known_delta"]


def _contributions(headers, sums):
    """What orders add to their report groups, for their current headers and line sums per category."""
    both = sums[sums["line_delta"] > 0].merge(headers[headers["valid"]], on="order_id")
    return both[PLACE + CUSTOMER].assign(
        orders_delta=1,
        items_delta=both["quantity_delta"],
        items_known_delta=both["quantity_known_delta"],
        completed_cents_delta=both["cents_delta"].where(both["completed"], 0),
        all_cents_delta=both["cents_delta"],
        all_known_delta=both["cents_known_delta"],
    )


def order_group_deltas(key, batches, state):
    """Per share of orders: keep the cleaned headers and per-category line sums; emit the change of their group contributions."""
    import pandas as pd

    rows = pd.concat(list(batches), ignore_index=True)
    arrived = rows.loc[rows["is_order"], ["order_id", *(c for c, _ in HEADER_FIELDS)]]
    lines = rows.loc[~rows["is_order"], ["order_id", "product_category", *SUMS]]
    old_headers, old_sums = map(unpacked, state.get) if state.exists else (arrived[:0], lines[:0])

    changed, replaced = newer_rows(arrived, old_headers, "order_id", "ts")
    headers = pd.concat([old_headers[~replaced], changed], ignore_index=True)
    sums = summed([old_sums, lines], ["order_id", "product_category"])
    state.update((packed(headers), packed(sums)))

    def touched(table):
        return table[table["order_id"].isin(rows["order_id"])]

    before = _contributions(touched(old_headers), touched(old_sums))
    before[FIGURES] = -before[FIGURES]
    change = summed([before, _contributions(touched(headers), touched(sums))], PLACE + CUSTOMER)
    if len(change):
        yield change


def customer_presence(key, batches, state):
    """Per share of (group, customer): count the customer's orders in the group; emit how many customers entered less those that left."""
    import pandas as pd

    rows = pd.concat(list(batches), ignore_index=True)[[*PLACE, "customer_id", "orders_delta"]]
    held = unpacked(state.get[0]) if state.exists else rows[:0]
    orders = summed([held, rows], [*PLACE, "customer_id"])
    state.update((packed(orders),))
    present = [table.loc[table["orders_delta"] > 0, PLACE].assign(customers_delta=sign) for table, sign in ((orders, 1), (held, -1))]
    change = summed(present, PLACE)
    if len(change):
        yield change


def _headers(orders: DataFrame) -> DataFrame:
    status = clean_lower("status")
    return orders.select(
        share_of("order_id").alias("share"),
        F.coalesce("order_id", F.lit(0).cast("long")).alias("order_id"),
        F.lit(True).alias("is_order"),
        F.unix_micros("ingested_at").alias("ts"),
        (status.isNotNull() & ~status.isin(*EXCLUDED_STATUSES)).alias("valid"),
        status.eqNullSafe("completed").alias("completed"),
        F.col("order_date").isNotNull().alias("has_date"),
        F.coalesce(F.unix_date("order_date"), F.lit(0)).alias("day"),
        clean_text("region").alias("region"),
        F.col("customer_id").isNotNull().alias("has_customer"),
        F.coalesce("customer_id", F.lit(0).cast("long")).alias("customer_id"),
        F.lit(None).cast("string").alias("product_category"),
        *[F.lit(0).cast("long").alias(c) for c in SUMS],
    )


def _categorised(deltas: DataFrame, products: DataFrame) -> DataFrame:
    categories = products.select("product_id", F.col("category").alias("product_category"))
    filler = {"boolean": False, "string": None}
    return deltas.join(categories, "product_id").select(
        share_of("order_id").alias("share"),
        "order_id",
        F.lit(False).alias("is_order"),
        *[F.lit(filler.get(t, 0)).cast(t).alias(c) for c, t in HEADER_FIELDS],
        "product_category",
        *[F.col(c).cast("long").alias(c) for c in SUMS],
    )


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str | None) -> None:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "5 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def report_rows(group_sums: DataFrame) -> DataFrame:
    """Report rows (or deletion markers for emptied groups) from summed group deltas."""
    revenue = cents_to_euros(F.coalesce("completed_cents", F.lit(0))).cast("decimal(28,2)")
    all_lines = F.when(F.col("all_known") > 0, cents_to_euros("all_cents").cast("decimal(28,2)"))
    return group_sums.select(
        (F.coalesce("orders", F.lit(0)) <= 0).alias("deleted"),
        F.struct(*GROUP).alias("group"),
        *GROUP,
        F.col("orders").cast("long").alias("total_orders"),
        F.when(F.col("items_known") > 0, F.col("items")).cast("long").alias("total_items_sold"),
        revenue.alias("total_revenue"),
        F.try_divide(all_lines.cast("double"), F.col("orders")).alias("avg_order_value"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("unique_customers"),
    )


def daily_revenue_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    raw_products: DataFrame,
    available_now: bool = True,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Run the four-step chain over the landed feeds; a bounded run publishes the report at the end."""
    products = stg_products(raw_products)
    items = feed_stream(spark, landing, "raw_order_items", schemas.RAW_ORDER_ITEMS, files_per_trigger)
    _start(line_delta_stream(items), f"{root}/line_deltas", f"{root}/_checkpoints/line_deltas", available_now, interval)

    orders = feed_stream(spark, landing, "raw_orders", schemas.RAW_ORDERS, files_per_trigger)
    deltas = spark.readStream.schema(LINE_DELTA).parquet(f"{root}/line_deltas")
    per_share = _headers(orders).unionByName(_categorised(deltas, products)).groupBy("share")
    contributions = per_share.applyInPandasWithState(order_group_deltas, CONTRIBUTION, ORDER_STATE, "append", "NoTimeout")
    _start(contributions, f"{root}/contributions", f"{root}/_checkpoints/contributions", available_now, interval)

    contrib = spark.readStream.schema(CONTRIBUTION).parquet(f"{root}/contributions")
    known = contrib.where("has_customer").withColumn("share", share_of(*PLACE, "customer_id"))
    presence = known.groupBy("share").applyInPandasWithState(customer_presence, PRESENCE, PRESENCE_STATE, "append", "NoTimeout")
    _start(presence, f"{root}/presence", f"{root}/_checkpoints/presence", available_now, interval)

    zero = F.lit(0).cast("long")
    customers = spark.readStream.schema(PRESENCE).parquet(f"{root}/presence")
    figures = contrib.select(*PLACE, *FIGURES, zero.alias("customers_delta")).unionByName(
        customers.select(*PLACE, *[zero.alias(c) for c in FIGURES], "customers_delta")
    )
    date = F.when(F.col("has_date"), F.date_from_unix_date("day"))
    dated = figures.withColumns({"report_date": date, "order_year": F.year(date), "order_month": F.month(date)})
    sums = dated.groupBy(*GROUP).agg(*[F.sum(c).alias(c.removesuffix("_delta")) for c in [*FIGURES, "customers_delta"]])
    log = ChangeLog(spark, f"{root}/report_changes")
    _run(sums, lambda batch, epoch_id: log.append(report_rows(batch), epoch_id), f"{root}/_checkpoints/report", available_now, interval)

    current = log.current("group", F.col(EPOCH))
    if current is None:
        return None
    report = current.where(~F.col("deleted")).drop("deleted", "group")
    return VersionedTable(spark, f"{root}/rpt_daily_revenue").publish(report)
