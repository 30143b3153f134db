"""Archives, URL filters, token rollups and shards."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections import defaultdict

import zstandard
from pyspark.sql import functions as F

from promoscope.llm import sharding, token_rollups, url_filters, warc_bundles


def test_archive_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 300)
    pages = [(i, f"http://host/{i}\r\nx", html) for i, html in enumerate(
        [None, "", "<p>a", "<p>é\r\n\r\n", "<p>a", "x" * 100_000, "<p>a"])] + [(None, None, "<p>none"), (6, None, "<p>a")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc_bundles.write_bundles(table.repartition(2), scratch)
    found = warc_bundles.read_bundles(index).collect()
    assert len(found) == len(pages)
    for row in found:
        html = next(html or "" for i, _, html in pages if i == row.page_id).encode()
        assert row.payload_bytes == len(html)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        expected = {0: 1, 2: 6, 4: 6}.get(row.page_id)
        assert (row.record_type, row.refers_to) == ("response" if expected is None else "revisit", expected)
        assert row.payload == (html if expected is None else None)
    some = warc_bundles.read_pages(index, spark.createDataFrame([(3,), (5,)], "page_id long")).collect()
    assert {row.page_id for row in some} == {3, 5}
    for row in index.collect():
        with open(row.bundle.removeprefix("file:"), "rb") as file:
            file.seek(row.frame_offset)
            frame = zstandard.decompress(file.read(row.frame_bytes))
        assert frame[row.record_offset:row.record_offset + row.record_bytes].startswith(b"WARC/1.1")
    assert warc_bundles.read_bundles(warc_bundles.write_bundles(table.where("false"), scratch)).count() == 0


def test_small_payloads_can_be_kept_in_full(spark, scratch):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    index = warc_bundles.write_bundles(table, scratch, least_revisit_bytes=3)
    assert {row.record_type for row in warc_bundles.read_bundles(index).collect()} == {"response"}


def day(number: int) -> dt.datetime:
    return dt.datetime(2024, 1, number)


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    changes = [
        ("ads", "Example.com", False, True, day(5)), ("ads", "example.com", False, False, day(10)),
        ("ads", "example.com", False, True, day(10)), ("ads", "example.com", False, True, day(20)),
        ("ok", "www.example.com/shop/", True, True, day(1)), ("ads", None, False, True, day(1)),
    ]
    captures = [
        (1, "http://www.example.com/a", day(4), False, None), (2, "http://www.example.com/a", day(5), True, "example.com"),
        (3, "http://EXAMPLE.com:80/?q", day(9), True, "example.com"), (4, "http://example.com", day(10), False, None),
        (5, "https://u@example.com/#x", day(21), True, "example.com"),
        (6, "http://www.example.com/shop/shoes?x", day(21), False, "www.example.com/shop"),
        (7, "http://www.example.com/shopping", day(21), True, "example.com"), (8, "http://notexample.com/", day(21), False, None),
        (9, None, day(21), False, None), (10, "no address", day(21), False, None), (11, "http://example.com", None, False, None),
    ]
    table = spark.createDataFrame(captures + captures[:1], "page_id long, url string, fetched_at timestamp, blocked boolean, expected string")
    listed = spark.createDataFrame(changes, "list string, entry string, allows boolean, added boolean, changed_at timestamp")
    found = url_filters.filter_captures(table, listed).collect()
    assert len(found) == len(captures) + 1
    assert {(r.page_id, r.blocked, r.entry) for r in found} == {(c[0], c[3], c[4]) for c in captures}
    assert url_filters.filter_captures(table, listed.where("false")).where("blocked").count() == 0


def test_rollup_follows_changes_and_counts_each_batch_once(spark, scratch):
    columns = "source string, lang string, tokenizer_version string, old_tokens long, new_tokens long"
    batches = {
        "load": [("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "en", "v1", None, 7)],
        "edit": [("a", "en", "v1", 10, 12), (None, "en", "v1", 7, None)],
        "none": [],
    }
    folder = f"{scratch}/rollup"
    for name, rows in batches.items():
        changes = spark.createDataFrame(rows, columns)
        assert token_rollups.commit_batch(changes, folder, name)
        assert not token_rollups.commit_batch(changes, folder, name)
    assert [tuple(row) for row in token_rollups.totals(spark, folder).collect()] == [("a", "en", "v1", 2, 17)]


def test_shards_fit_and_only_large_ones_are_split(spark, documents, texts, scratch):
    limit = 20_000
    repeated = documents.union(documents.where("doc_id = 5").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("n"))
    found = sharding.write_shards(repeated, f"{scratch}/shards", limit).collect()
    assert len(found) == len(texts) + 200
    shards = defaultdict(list)
    for row in found:
        assert row.bytes == len((texts[row.doc_id] or "").encode())
        shards[row.shard].append(row)
    for name, rows in shards.items():
        assert sum(row.bytes for row in rows) <= limit or len(rows) == 1
        if len(name) > 1 and "-" not in name:
            parent = [row for row in found if row.shard.startswith(name[:-1])]
            assert sum(row.bytes for row in parent) > limit
    assert sharding.with_shards(documents.where("false"), limit).count() == 0
