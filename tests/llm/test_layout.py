"""Shards and the web archive."""

from __future__ import annotations

import base64
import hashlib
import tempfile

import pytest

from armada.llm import sharding, warc
from tests.llm.rows import documents, empty


@pytest.mark.parametrize("shards", [1, 5])
def test_shards_have_near_equal_bytes_and_gapless_slots(spark, shards):
    docs = documents(spark)
    rows = sharding.shard_by_bytes(docs, shards=shards, part_rows=7).collect()
    assert set(docs.columns) <= set(rows[0].asDict()) and rows[0]["_key"] == rows[0]["_offset"] == "x"
    assert len(rows) == docs.count() and all(r["size"] == len((r.text or "").encode()) + 1 for r in rows)
    total = [sum(r["size"] for r in rows if r.shard == k) for k in range(shards)]
    assert max(total) - min(total) <= 2 * max(r["size"] for r in rows)
    for k in range(shards):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))


def test_many_copies_of_one_text_are_divided(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 3 = 0, concat('t', id), 'the same text') AS text")
    totals = [r[1] for r in sharding.shard_by_bytes(docs, shards=8).groupBy("shard").sum("size").collect()]
    assert len(totals) == 8 and max(totals) < 1.01 * min(totals)
    assert sharding.shard_by_bytes(empty(spark)).count() == 0


def parse_warc(data: bytes) -> list[tuple[dict, bytes]]:
    """Headers and block of every record of a WARC file, by the format's rules alone."""
    records = []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert version == "WARC/1.1" and data[size:size + 4] == b"\r\n\r\n"
        records.append((headers, data[:size]))
        data = data[size + 4:]
    return records


def test_archive_gives_back_every_record(spark):
    pages = [(3, "u3", "<p>same</p>"), (1, "u1", "<p>same</p>"), (2, None, "<p>é</p>"), (4, "u\r\n4", None), (5, "u5", ""), (6, "u6", "x" * 300_000)]
    path = tempfile.mkdtemp(prefix="archive-") + "/a"
    warc.write_archive(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    rows = {r.page_id: r for r in warc.read_records(spark, path).withColumn("record", warc.record_bytes()).collect()}
    for page_id, _, html in pages:
        body, r = (html or "").encode(), rows[page_id]
        assert bytes(r.payload) == body and r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ") and rest == body + b"\r\n\r\n"
    parsed = parse_warc(b"".join(bytes(rows[page_id].record) for page_id, _, _ in pages))
    assert [block for _, block in parsed] == [(html or "").encode() for _, _, html in pages]
    assert all(("WARC-Profile" in headers) == (headers["WARC-Type"] == "revisit") and headers["Content-Type"] for headers, _ in parsed)
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 4), 6: ("response", None)}
    odd = [(None, "u", "same"), (7, "u", "same"), (7, "u", "same"), (None, "u", "alone")]  # without a number, and delivered twice
    warc.write_archive(spark.createDataFrame(odd, "page_id long, url string, html string"), path + "-odd")
    got = [(r.page_id, bytes(r.payload), r.record_type) for r in warc.read_records(spark, path + "-odd").collect()]
    assert sorted(map(str, got)) == sorted(map(str, [(None, b"same", "response"), *[(7, b"same", "response")] * 2, (None, b"alone", "response")]))
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path + "-empty")
    assert warc.read_records(spark, path + "-empty").count() == 0
