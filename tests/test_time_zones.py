"""Results do not depend on the session time zone: all calendar logic is in UTC."""

from collections import Counter

import pytest

from cartwright import jobs
from tests.compare import normalise

ZONE_SENSITIVE = [
    "late_arrival_profile",
    "source_freshness",
    "customer_history_snapshot",
    "customer_snapshot_check_cols",
    "carts_to_orders",
    "incremental_order_fact",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_another_session_time_zone(spark, small_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = Counter(normalise(tuple(r)) for r in getattr(jobs, name)(spark, small_dir).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = Counter(normalise(tuple(r)) for r in getattr(jobs, name)(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere
