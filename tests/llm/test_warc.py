"""WARC archives: an exact round trip, pushed filters and odd payloads."""

import base64
import hashlib
import io
import re

from pyspark.sql import functions as F

from gamepulse.llm import warc
from gamepulse.llm.storage import Workspace

PAGES = [
    (1, "http://a.org/", "<p>same</p>"), (2, "http://b.org/ä b\r\nX: y", "<p>same</p>"), (3, None, None), (4, "http://c.org", ""),
    (5, "http://d.org", "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n" * 3), (6, "http://e.org", "é" * 300_000), (None, "http://f.org", "no id"),
]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = Workspace(spark, "test-warc").folder
    warc.write_warc(warc.page_records(pages), folder)
    rows = {r.record_id: r for r in warc.read_warc(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        row = rows[f"urn:page:{'' if page_id is None else page_id}"]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        last = {1: 2, 3: 4}.get(page_id)
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:page:{last}") if last else ("response", None))
        assert row.payload == (b"" if last else payload)
        assert row.target_uri == (url and url.replace(" ", "%20").replace("\r", "%0D").replace("\n", "%0A"))


def test_filters_reach_the_reader(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = Workspace(spark, "test-warc").folder
    warc.write_warc(warc.page_records(pages), folder)
    found = warc.read_warc(spark, folder, "record_id string, record_type string").where(F.col("record_type") == "revisit")
    assert not re.search(r"\bFilter\b", found._jdf.queryExecution().executedPlan().toString())
    assert sorted(r.record_id for r in found.collect()) == ["urn:page:1", "urn:page:3"]
    named = warc.read_warc(spark, folder, "record_id string, refers_to string").where("refers_to IS NOT NULL")
    assert sorted(r.record_id for r in named.collect()) == ["urn:page:1", "urn:page:3"]
    assert warc.read_warc(spark, folder).rdd.getNumPartitions() > 1


def test_plain_records_are_passed_over():
    record = dict(record_type="response", target_uri=None, refers_to=None, payload_digest="D", payload_bytes=200_000, payload=b"x" * 200_000)
    data = b"".join(warc.record_bytes(record | {"record_id": f"urn:{i}"}, "2026-01-01T00:00:00Z") for i in range(3))
    found = list(warc.read_records(io.BytesIO(data), {"record_id": {"urn:1"}}, ["record_id", "payload"]))
    assert found == [("urn:1", record["payload"])]
    assert [r[0] for r in warc.read_records(io.BytesIO(data), {}, ["record_id"])] == ["urn:0", "urn:1", "urn:2"]


def test_empty_table(spark):
    folder = Workspace(spark, "test-warc").folder
    warc.write_warc(warc.page_records(spark.createDataFrame([], "page_id long, url string, html string")), folder)
    assert warc.read_warc(spark, folder).count() == 0
