"""Shop-API payloads to warehouse rows.

A landed batch is one row: a timestamp, an array of users and an array of
carts holding product entries. All reshaping happens inside the row with
higher-order array functions (``transform``, ``aggregate``, ``filter``), so
turning any number of batches into orders, lines, customers and products is a
map-only job after re-landed copies are dropped; nothing is grouped by batch.

Ids derive from the batch timestamp, never the clock, so replaying a batch
reproduces the same keys:

* order_id = epoch seconds of the batch × 1000 + 0-based cart position;
* order_item_id = order_id × 100 + n, where n counts product entries across
  the whole batch in cart order, then entry order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.schemas import LANDED_BATCH

ORDER_ID_FACTOR = 1000
ITEM_ID_FACTOR = 100
DEFAULT_SIGNUP_DATE = "2023-01-01"
DEFAULT_COUNTRY = "ES"
DEFAULT_LANGUAGE = "es"
DEFAULT_STATUS = "completed"
DEFAULT_CURRENCY = "EUR"
DEFAULT_CATEGORY = "Other"
DEFAULT_SUBCATEGORY = "General"
DEFAULT_QUANTITY = 1
UNNAMED_PRODUCT_PREFIX = "Product "
BIRTH_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def distinct_batches(api_batches: DataFrame) -> DataFrame:
    """One row per batch timestamp; re-landed copies are identical and count once."""
    return api_batches.dropDuplicates(["batch_timestamp"])


def batch_epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a 'YYYY-MM-DDTHH:MM:SS' UTC batch timestamp."""
    return F.unix_timestamp(F.concat(ts, F.lit("+00:00")), "yyyy-MM-dd'T'HH:mm:ssXXX")


def batch_date(ts: Column) -> Column:
    """Calendar date of a batch timestamp."""
    return F.to_date(F.substring(ts, 1, 10))


def price_to_cents(price: Column) -> Column:
    """Double price × 100 rounded half to even; 0 when the price is null."""
    return F.coalesce(F.bround(price * 100.0, 0).cast("long"), F.lit(0).cast("long"))


def parse_birth_date(text: Column) -> Column:
    """year-month-day with or without leading zeros; default when null; null when invalid."""
    valid = F.when(text.rlike(BIRTH_DATE_PATTERN), text.try_cast("date"))
    return F.when(text.isNull(), F.lit(DEFAULT_SIGNUP_DATE).cast("date")).otherwise(valid)


def full_name(first: Column, last: Column) -> Column:
    """The non-null parts joined by one space; null when both are null."""
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last)
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row; written out inside a lambda it is worked out per element."""
    return F.transform(F.array(value), use)[0]


def _order_id(seconds: Column, cart_pos: Column) -> Column:
    return seconds * ORDER_ID_FACTOR + cart_pos


def customer_entries(users: Column) -> Column:
    """Customer structs, one per user entry, in user order."""
    return F.transform(
        F.coalesce(users, F.array()),
        lambda u: F.struct(
            u["id"].alias("customer_id"),
            full_name(u["firstName"], u["lastName"]).alias("customer_name"),
            u["email"].alias("email"),
            F.lit(DEFAULT_COUNTRY).alias("country"),
            parse_birth_date(u["birthDate"]).alias("signup_date"),
            F.lit(DEFAULT_LANGUAGE).alias("preferred_language"),
        ),
    )


def order_entries(carts: Column, ts: Column) -> Column:
    """Order structs, one per cart (empty carts included), in cart order."""
    time = F.struct(batch_epoch_seconds(ts).alias("seconds"), batch_date(ts).alias("date"))
    return _once(
        time,
        lambda t: F.transform(
            F.coalesce(carts, F.array()),
            lambda c, i: F.struct(
                _order_id(t["seconds"], i).alias("order_id"),
                c["userId"].alias("customer_id"),
                t["date"].alias("order_date"),
                F.lit(DEFAULT_STATUS).alias("status"),
                F.lit(None).cast("string").alias("region"),
                F.lit(DEFAULT_CURRENCY).alias("currency"),
            ),
        ),
    )


def _products(cart: Column) -> Column:
    return F.coalesce(cart["products"], F.array())


def item_entries(carts: Column, ts: Column) -> Column:
    """Order line structs, one per product entry, in counter order."""
    carts = F.coalesce(carts, F.array())
    known = F.struct(batch_epoch_seconds(ts).alias("seconds"), F.transform(carts, lambda c: F.size(_products(c))).alias("sizes"))

    def lines_of_cart(c: Column, first: Column) -> Column:
        return F.transform(
            _products(c),
            lambda p, j: F.struct(
                (first["order_id"] * ITEM_ID_FACTOR + first["offset"] + j).alias("order_item_id"),
                first["order_id"].alias("order_id"),
                p["id"].alias("product_id"),
                F.coalesce(p["quantity"], F.lit(DEFAULT_QUANTITY)).alias("quantity"),
                price_to_cents(p["price"]).alias("unit_price_cents"),
            ),
        )

    def lines(k: Column) -> Column:
        def first(i: Column) -> Column:
            offset = F.aggregate(F.slice(k["sizes"], 1, i), F.lit(0), lambda acc, x: acc + x)
            return F.struct(_order_id(k["seconds"], i).alias("order_id"), offset.alias("offset"))

        return F.flatten(F.transform(carts, lambda c, i: _once(first(i), lambda f: lines_of_cart(c, f))))

    return _once(known, lines)


def product_entries(carts: Column) -> Column:
    """Distinct products of a batch in order of first occurrence; the first entry wins.

    A null id is one product. Each entry is kept when it stands where its id
    (null-safe, as a struct) is found first among the batch's entries.
    """
    entries = F.flatten(F.transform(F.coalesce(carts, F.array()), lambda c: _products(c)))

    def product(entry: Column) -> Column:
        return F.struct(entry["id"].alias("id"))

    def first_entries(all_entries: Column) -> Column:
        return _once(
            F.transform(all_entries, product),
            lambda ids: F.filter(all_entries, lambda p, k: F.array_position(ids, product(p)) == k + 1),
        )

    firsts = _once(entries, first_entries)
    return F.transform(
        firsts,
        lambda p: F.struct(
            p["id"].alias("product_id"),
            F.coalesce(p["title"], F.concat(F.lit(UNNAMED_PRODUCT_PREFIX), p["id"].cast("string"))).alias(
                "product_name"
            ),
            F.coalesce(p["category"], F.lit(DEFAULT_CATEGORY)).alias("category"),
            F.lit(DEFAULT_SUBCATEGORY).alias("subcategory"),
            price_to_cents(p["price"]).alias("unit_price_cents"),
        ),
    )


def _explode(batches: DataFrame, entries: Column) -> DataFrame:
    return batches.select("batch_timestamp", F.explode(entries).alias("e")).select("batch_timestamp", "e.*")


def users_to_customers(batches: DataFrame, with_position: bool = False) -> DataFrame:
    """Customer rows, one per user entry of every batch, no deduplication.

    ``with_position`` adds ``user_pos``, the entry's 0-based place in its batch.
    """
    if not with_position:
        return _explode(batches, customer_entries(F.col("users")))
    return batches.select(
        "batch_timestamp", F.posexplode(customer_entries(F.col("users"))).alias("user_pos", "e")
    ).select("batch_timestamp", "user_pos", "e.*")


def carts_to_orders(batches: DataFrame) -> DataFrame:
    """One order per cart of every batch."""
    return _explode(batches, order_entries(F.col("carts"), F.col("batch_timestamp")))


def carts_to_order_items(batches: DataFrame) -> DataFrame:
    """One order line per product entry of every cart."""
    return _explode(batches, item_entries(F.col("carts"), F.col("batch_timestamp")))


def carts_to_products(batches: DataFrame) -> DataFrame:
    """Distinct products of each batch, first occurrence winning."""
    return _explode(batches, product_entries(F.col("carts")))


def pack_batches(batches: DataFrame) -> DataFrame:
    """One document row per batch: its timestamp, cart count and the four row arrays."""
    ts = F.col("batch_timestamp")
    packed = batches.select(
        ts,
        F.size(F.coalesce("carts", F.array())).alias("order_count"),
        order_entries(F.col("carts"), ts).alias("orders"),
        customer_entries(F.col("users")).alias("customers"),
        product_entries(F.col("carts")).alias("products"),
        item_entries(F.col("carts"), ts).alias("order_items"),
    )
    return packed.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDED_BATCH.fields])


def batch_summary(batches: DataFrame) -> DataFrame:
    """Per batch, the counts a load would write: orders, lines, customers, distinct products."""
    carts = F.coalesce(F.col("carts"), F.array())
    product_ids = F.flatten(F.transform(carts, lambda c: F.transform(_products(c), lambda p: p["id"])))
    return batches.select(
        "batch_timestamp",
        F.size(carts).cast("long").alias("orders"),
        F.size(product_ids).cast("long").alias("line_items"),
        F.size(F.coalesce(F.col("users"), F.array())).cast("long").alias("customers"),
        F.size(product_entries(F.col("carts"))).cast("long").alias("products"),
    )


def with_load_time(rows: DataFrame) -> DataFrame:
    """Batch rows as the raw feeds have them: loaded at the batch's time."""
    return rows.withColumn("ingested_at", F.timestamp_seconds(batch_epoch_seconds(F.col("batch_timestamp"))))


def latest_by_batch(rows: DataFrame, key: str, position: Column | None = None) -> DataFrame:
    """Per non-null ``key``, the row of the greatest batch timestamp (then the last position)."""
    order = F.struct("batch_timestamp", position) if position is not None else F.col("batch_timestamp")
    cols = [c for c in rows.columns if c != "batch_timestamp"]
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), order).alias("_row"))
        .select("_row.*")
    )


def upsert_rows(master: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Distinct master rows with every updated key replaced by its update row, plus new keys."""
    kept = master.distinct().join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*master.columns))
