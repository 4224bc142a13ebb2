"""Web archives: an exact round trip, and the merged index against a plain sort."""

import base64
import hashlib
import random

import pytest

from pollwise.llm import warc


@pytest.fixture(scope="module")
def pages(spark):
    tricky = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n\r\n</p>\r\n"  # made up: looks like another record
    rows = [
        (5, "http://www.b.example/x", "same"), (2, "https://b.example/x#top", "same"), (9, "https://a.b.example:8080/", "same"),
        (1, "http://a.example", None), (3, None, ""), (-4, "no url at all\r\nX: y", tricky), (7, "http://c.example/é", "é" * 70_000),
        (8, "http://c.example/é", "\r\n\r\n"), (None, "http://z.example", "lone"), (2, "https://b.example/x#top", "same"),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, archive string").repartition(3)


def test_round_trip(spark, pages, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    records = warc.read_pages(spark, folder).collect()
    kept = {r.page_id: r.html for r in records if r.record_type == "response"}
    found = sorted((r.page_id or 0, r.html if r.record_type == "response" else kept[r.refers_to]) for r in records)
    assert found == sorted((r.page_id or 0, r.html or "") for r in pages.collect())
    assert {(r.page_id, r.refers_to) for r in records if r.record_type == "revisit"} == {(5, 2), (9, 2), (3, 1)}


def test_index_states_payloads_and_order(spark, pages, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    index = warc.capture_histories(warc.sorted_runs(spark, folder)).collect()
    payloads = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert len(index) == 10 and all(r.intact for r in index)
    for row in index:
        payload = payloads[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    keys = [tuple((v is not None, 0 if v is None else v) for v in (r[c] for c in warc.ORDER)) for r in index]
    assert keys == sorted(keys)
    assert [r.page_id for r in index if r.url_key == "example,b)/x"] == [2, 2, 5]


def test_small_payloads_can_all_be_kept(spark, pages, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder, least_bytes=5)
    assert {r.record_type for r in warc.sorted_runs(spark, folder).collect()} == {"response"}


def test_no_pages(spark, pages, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(pages.limit(0), folder)
    assert warc.capture_histories(warc.sorted_runs(spark, folder)).count() == 0


def test_loser_tree_merges_like_a_sort():
    chance = random.Random(3)
    for k in range(12):
        runs = [sorted(chance.choices(range(20), k=chance.randrange(8))) for _ in range(k)]
        found = list(warc.merged(runs))
        assert [(runs[r][p], r, p) for r, p in found] == sorted((v, r, p) for r, run in enumerate(runs) for p, v in enumerate(run))


def test_url_keys():
    keys = {"http://www.News.example.org:80/A?b=1#c": "org,example,news)/A?b=1", "HTTPS://u:p@x.org:8443": "org,x:8443)/", "plain Text": "plain text"}
    assert {u: warc.url_key(u) for u in keys} == keys and warc.url_key(None) == ""
