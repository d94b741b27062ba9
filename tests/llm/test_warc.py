from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

from pyspark.sql import Row

from cartwright.llm import warc


def pages(spark):
    """Equal payloads, an empty and a null one, a null url, and one payload larger than a read."""
    rows = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c", ""), (4, "http://d", None), (5, "http://e", "é\r\n\r\nWARC/1.1" + "x" * 300_000), (6, "http://f\nX: y", "own")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip(spark, scratch):
    warc.register(spark)
    table = pages(spark)
    warc.archive_pages(table).repartition(3).write.format("warc").mode("append").save(f"{scratch}/archive")
    found = {int(r.record_id[10:-1]): r for r in spark.read.format("warc").load(f"{scratch}/archive").collect()}
    for row in table.collect():
        payload, record = (row.html or "").encode(), found[row.page_id]
        assert record.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.payload_bytes == len(payload)
        holder = {1: 2, 3: 4}.get(row.page_id)
        assert record.record_type == ("revisit" if holder else "response")
        assert record.refers_to == (f"<urn:page:{holder}>" if holder else None)
        assert record.payload == (None if holder else payload)


def test_filters_and_skipped_payloads(spark, scratch):
    warc.register(spark)
    warc.archive_pages(pages(spark)).coalesce(1).write.format("warc").mode("append").save(f"{scratch}/archive")
    records = spark.read.format("warc").option("payloads", "false").load(f"{scratch}/archive")
    assert records.where("record_type = 'revisit'").count() == 2
    assert records.where("record_type in ('response') and target_uri = 'http://e'").select("payload_bytes", "payload").collect() == [(300_014, None)]


def test_archives_from_elsewhere(spark, scratch):
    """Plain files, and compressed ones that do not state their packed length."""
    warc.register(spark)
    os.mkdir(f"{scratch}/archive")
    body = b"hello"
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 5\r\n\r\n" + body + b"\r\n\r\n"
    with open(f"{scratch}/archive/plain.warc", "wb") as f:
        f.write(record * 3)
    with open(f"{scratch}/archive/packed.warc.gz", "wb") as f:
        f.write(gzip.compress(record) * 2)
    found = spark.read.format("warc").load(f"{scratch}/archive")
    assert [bytes(r.payload) for r in found.collect()] == [body] * 5
    assert found.where("record_type = 'response'").count() == 0


def test_unwanted_payloads_stay_packed():
    """Of a filtered record, little more than its headers is unpacked."""
    record = warc.packed_record(Row(
        record_type="response", record_id="<urn:page:1>", target_uri=None, refers_to=None, payload_digest="sha1:x", payload_bytes=10**7, payload=b"a" * 10**7
    ))
    member = warc._Member(io.BytesIO(record), len(record))
    member.find(b"\r\n\r\n")
    assert len(member.data) <= 2 * warc.CHUNK
    assert not list(warc.read_records(io.BytesIO(record * 3), 3 * len(record), {"record_type": frozenset({"revisit"})}, True))
    assert [len(r[-1]) for r in warc.read_records(io.BytesIO(record * 3), 3 * len(record), {}, True)] == [10**7] * 3


def test_no_pages(spark, scratch):
    warc.register(spark)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.archive_pages(none).write.format("warc").mode("append").save(f"{scratch}/archive")
    assert spark.read.format("warc").load(f"{scratch}/archive").count() == 0
