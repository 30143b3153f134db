"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from promoscope.llm import ngram_join
from promoscope.llm.components import connected_components


def all_pairs(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Class and number of links of each document."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (group[i], links[i]) for i in sets}


def test_join_finds_the_links_and_classes_of_all_pairs(documents, texts):
    found = {row.doc_id: (row.class_id, row.n_links) for row in ngram_join.ngram_join(documents).collect()}
    assert found == all_pairs(list(enumerate(texts)))


@pytest.mark.parametrize(("rows", "tile_rows", "tile_runs"), [(1, 512, 1 << 20), (3, 2, 1 << 20), (2048, 2, 100)])
def test_large_buckets_are_compared_in_blocks_and_tiles(documents, texts, monkeypatch, rows, tile_rows, tile_runs):
    monkeypatch.setattr(ngram_join, "_TILE_ROWS", tile_rows)
    monkeypatch.setattr(ngram_join, "_TILE_RUNS", tile_runs)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", rows)
    found = {row.doc_id: (row.class_id, row.n_links) for row in ngram_join.ngram_join(documents).collect()}
    assert found == all_pairs(list(enumerate(texts)))


def test_band_choice_meets_the_recall():
    for threshold, recall in ((0.8, 0.98), (0.5, 0.9), (0.9, 0.999)):
        bands, rows = ngram_join.choose_bands(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall


def test_band_keys_agree_as_often_as_similarity_says():
    random = np.random.default_rng(1)
    hits = 0
    for _ in range(300):
        common = random.integers(0, 2**63, 80, dtype=np.uint64)
        sets = [np.concatenate([common, random.integers(0, 2**63, 10, dtype=np.uint64)]) for _ in range(2)]
        keys = ngram_join.band_keys(np.concatenate(sets), np.array([0, 90, 180]), 22, 8)
        hits += (keys[0] == keys[1]).any()
    assert hits / 300 > 0.95


def test_one_document_of_each_class_stays(documents, texts):
    classes = {group for group, _ in all_pairs(list(enumerate(texts))).values()}
    clashing = documents.withColumns({"id": F.lit(1), "class_id": F.lit(2)})
    kept = ngram_join.one_of_each_class(clashing)
    assert kept.columns == clashing.columns
    assert {row.doc_id for row in kept.collect()} == classes


def test_null_ids_repeated_rows_and_empty_tables(spark, documents, no_documents):
    rows = [(None, "some words that stand here now"), (1, "some words that stand here now"),
            (1, "some words that stand here now"), (2, "some words that stand here now")]
    found = ngram_join.ngram_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, None, 0)]
    assert ngram_join.ngram_join(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {tuple(row) for row in connected_components(links).collect()}
    assert found == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
