"""Type-2 customer history against a step-by-step model, plus edge cases."""

import hashlib
from datetime import date, datetime, timezone

import duckdb
import pytest

from cartwright import jobs
from cartwright.operators import history

CLEAN_EXTRACTS = """
SELECT DISTINCT CAST(extracted_at AS DATE) AS day, customer_id, trim(customer_name, ' ') AS customer_name,
       lower(trim(email, ' ')) AS email, upper(trim(country, ' ')) AS country, signup_date,
       lower(trim(preferred_language, ' ')) AS preferred_language
FROM read_parquet('{d}/customer_extracts.parquet')
QUALIFY row_number() OVER (PARTITION BY CAST(extracted_at AS DATE), customer_id ORDER BY extracted_at DESC,
    customer_name DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST, signup_date DESC NULLS LAST,
    preferred_language DESC NULLS LAST) = 1
"""
RUN_TIMES = "SELECT CAST(extracted_at AS DATE) AS day, max(extracted_at) FROM read_parquet('{d}/customer_extracts.parquet') GROUP BY 1 ORDER BY 1"
ATTRS = ["customer_name", "email", "country", "signup_date", "preferred_language"]


def _runs(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(CLEAN_EXTRACTS.format(d=data_dir)).fetchall()
    times = con.execute(RUN_TIMES.format(d=data_dir)).fetchall()
    by_day = {}
    for day, key, *attrs in rows:
        by_day.setdefault(day, {})[key] = dict(zip(ATTRS, attrs))
    return [(t.astimezone(timezone.utc).replace(tzinfo=None), by_day[day]) for day, t in times]


def _midnight(d):
    return None if d is None else datetime(d.year, d.month, d.day)


def expected_timestamp_history(runs):
    versions = []
    for run_time, src in runs:
        open_by_key = {v["customer_id"]: v for v in versions if v["valid_to"] is None}
        for key, v in open_by_key.items():
            if key not in src:
                v["valid_to"] = run_time
        for key, row in src.items():
            upd = _midnight(row["signup_date"])
            v = open_by_key.get(key)
            if v is not None and not (v["updated_at"] is not None and upd is not None and v["updated_at"] < upd):
                continue
            if v is not None:
                v["valid_to"] = upd
            text = f"{key}|{upd.strftime('%Y-%m-%d %H:%M:%S') if upd else ''}"
            versions.append(
                {"customer_id": key, **row, "version_id": hashlib.md5(text.encode()).hexdigest(),
                 "updated_at": upd, "valid_from": upd, "valid_to": None}
            )
    return versions


def expected_column_history(runs, compared=("customer_name", "email", "country")):
    versions = []
    for run_time, src in runs:
        open_by_key = {v["customer_id"]: v for v in versions if v["valid_to"] is None}
        for key, v in open_by_key.items():
            if key not in src:
                v["valid_to"] = run_time
        for key, row in src.items():
            v = open_by_key.get(key)
            if v is not None and all(v[c] == row[c] for c in compared):
                continue
            if v is not None:
                v["valid_to"] = run_time
            versions.append({"customer_id": key, **row, "valid_from": run_time, "valid_to": None})
    return versions


def _as_set(rows, cols):
    return sorted((tuple(r[c] for c in cols) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_timestamp_history_matches_step_by_step_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = jobs.customer_history_snapshot(spark, data_dir)
    cols = got.columns
    expected = expected_timestamp_history(_runs(data_dir))
    assert _as_set([r.asDict() for r in got.collect()], cols) == _as_set(expected, cols)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_column_history_matches_step_by_step_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = jobs.customer_snapshot_check_cols(spark, data_dir)
    cols = got.columns
    expected = expected_column_history(_runs(data_dir))
    assert _as_set([r.asDict() for r in got.collect()], cols) == _as_set(expected, cols)
    opened = [r.customer_id for r in got.where("valid_to IS NULL").collect()]
    assert len(opened) == len(set(opened))


def test_point_in_time_attaches_the_version_valid_on_the_order_date(spark, small_dir):
    versions = [r.asDict() for r in jobs.customer_snapshot_check_cols(spark, small_dir).collect()]
    by_key = {}
    for v in versions:
        by_key.setdefault(v["customer_id"], []).append(v)
    got = jobs.point_in_time_customer_orders(spark, small_dir).collect()
    assert len(got) == jobs.fct_orders(spark, small_dir).count()
    for r in got:
        at = _midnight(r.order_date)
        match = [
            v for v in by_key.get(r.customer_id, [])
            if at is not None and v["valid_from"] <= at and (v["valid_to"] is None or at < v["valid_to"])
        ]
        assert len(match) <= 1
        expected = (match[0]["customer_name"], match[0]["email"], match[0]["country"]) if match else (None, None, None)
        assert (r.customer_name, r.email, r.country) == expected


def _extract(spark, rows):
    # Made-up cleaned customer extract rows for the test.
    return spark.createDataFrame(
        rows,
        "customer_id long, customer_name string, email string, country string, signup_date date, "
        "preferred_language string",
    )


T1 = datetime(2025, 7, 1, 3)
T2 = datetime(2025, 10, 1, 3)


def test_email_change_alone_versions_only_by_columns(spark):
    first = _extract(spark, [(1, "Ana", "a@x.es", "ES", date(2024, 1, 1), "es")])
    second = _extract(spark, [(1, "Ana", "ana@x.es", "ES", date(2024, 1, 1), "es")])
    ts = history.snapshot_by_timestamp(history.snapshot_by_timestamp(None, first, T1), second, T2)
    assert ts.count() == 1
    cols = history.snapshot_by_columns(history.snapshot_by_columns(None, first, T1), second, T2)
    rows = sorted(cols.collect(), key=lambda r: r.valid_from)
    assert [(r.email, r.valid_from, r.valid_to) for r in rows] == [("a@x.es", T1, T2), ("ana@x.es", T2, None)]


def test_later_signup_date_reopens_and_missing_key_closes_at_run_time(spark):
    first = _extract(spark, [(1, "Ana", "a@x.es", "ES", date(2024, 1, 1), "es"), (2, "Bo", "b@x.es", "FR", date(2024, 2, 1), "fr")])
    second = _extract(spark, [(1, "Ana", "a@x.es", "ES", date(2024, 3, 1), "es")])
    h = history.snapshot_by_timestamp(history.snapshot_by_timestamp(None, first, T1), second, T2)
    rows = {(r.customer_id, r.valid_from): r.valid_to for r in h.collect()}
    assert rows == {
        (1, datetime(2024, 1, 1)): datetime(2024, 3, 1),
        (1, datetime(2024, 3, 1)): None,
        (2, datetime(2024, 2, 1)): T2,
    }
    again = history.snapshot_by_timestamp(h, second, T2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, h.collect()))


def test_earlier_or_null_signup_date_is_ignored(spark):
    first = _extract(spark, [(1, "Ana", "a@x.es", "ES", date(2024, 3, 1), "es")])
    for moved in (date(2024, 1, 1), None):
        second = _extract(spark, [(1, "Ana", "new@x.es", "ES", moved, "es")])
        h = history.snapshot_by_timestamp(history.snapshot_by_timestamp(None, first, T1), second, T2)
        assert [(r.email, r.valid_to) for r in h.collect()] == [("a@x.es", None)]


def test_row_extracted_last_counts(spark):
    """Of rows extracted at the same time, the greatest after cleaning."""
    rows = [(1, "Zoe", "a@x.es", "ES", None, "es", T1), (1, "Ana", "b@x.es", "ES", None, "es", T2), (1, " Ana ", "C@x.es", "ES", None, "es", T2)]
    columns = "customer_id long, customer_name string, email string, country string, signup_date date, preferred_language string, extracted_at timestamp"
    assert [tuple(r)[:3] for r in history.extract_rows(spark.createDataFrame(rows, columns)).collect()] == [(1, "Ana", "c@x.es")]


def test_current_customers_are_the_open_versions(spark, small_dir):
    versions = expected_column_history(_runs(small_dir))
    expected = {v["customer_id"]: (v["customer_name"], v["email"], v["valid_from"]) for v in versions if v["valid_to"] is None}
    got = {r.customer_id: (r.customer_name, r.email, r.valid_from) for r in jobs.current_customers(spark, small_dir).collect()}
    assert got == expected


def test_histories_without_extracts_have_their_own_columns(spark, small_dir, scratch):
    from cartwright.operators import history
    from cartwright.plans.history import column_change_history, timestamp_history

    none = spark.read.parquet(f"{small_dir}/customer_extracts.parquet").limit(0)
    for run, columns in ((column_change_history, history.COLUMNS_HISTORY), (timestamp_history, history.TIMESTAMP_HISTORY)):
        assert run(spark, none, f"{scratch}/{run.__name__}").schema == spark.createDataFrame([], columns).schema


def test_new_extract_leaves_stored_versions_alone_and_costs_one_run(spark, small_dir, scratch):
    import os

    from cartwright.plans.history import column_change_history

    extracts = spark.read.parquet(f"{small_dir}/customer_extracts.parquet")
    column_change_history(spark, extracts.where("extracted_at < timestamp '2026-01-01'"), scratch)
    before = {f: os.path.getmtime(f"{scratch}/{f}/_SUCCESS") for f in os.listdir(scratch)}
    grown = column_change_history(spark, extracts.where("extracted_at < timestamp '2026-04-01'"), scratch)
    assert len(os.listdir(scratch)) == len(before) + 1
    assert {f: os.path.getmtime(f"{scratch}/{f}/_SUCCESS") for f in before} == before
    expected = expected_column_history([run for run in _runs(small_dir) if run[0] < datetime(2026, 4, 1)])
    assert _as_set([r.asDict() for r in grown.collect()], grown.columns) == _as_set(expected, grown.columns)
