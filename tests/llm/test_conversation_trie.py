"""The prefix trie against one built from dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from promoscope.llm.conversation_trie import RangeMinimum, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_trie(rows):
    nodes, children = defaultdict(list), defaultdict(set)
    for conv, turns, _ in sorted((row for row in rows if row[0] is not None), key=lambda row: row[0]):
        path = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append((conv, depth == len(path)))
            if depth:
                children[path[:depth - 1]].add(path[:depth])

    def below(path):
        leaves, saved = (0 if children[path] else 1), (len(nodes[path]) - 1) * len(path[-1][1].split() if path else ())
        for child in children[path]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted((members[0][0], len(path), nodes[path[:-1]][0][0] if path else -1, len(members), len(children[path]), *below(path),
                   sha256(",".join(str(conv) for conv, ends in members if ends).encode()).hexdigest()) for path, members in nodes.items())


def made_up_rows():
    draw = random.Random(5)
    rows = [(conv, [(draw.choice(["user", "bot"]), draw.choice(["", "yes", "no  no", "go on\nthen"])) for _ in range(draw.randint(0, 6))], "x")
            for conv in range(300)]
    rows += [(1000 + i, [("user", "the same"), ("bot", "again")] * 20, None) for i in range(40)]
    return rows + [(2000, None, "x"), (2001, [(None, None)], "x"), (2002, [("", "")], "x"), (None, [("user", "lost")], "x"), (-7, [], "x")]


@pytest.mark.parametrize("batch", [3, 64, 10_000])
def test_every_opening_matches_a_plain_trie(spark, batch):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        found = prefix_trie(spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((row[0], row[1], -1 if row[2] is None else row[2], *row[3:]) for row in found) == plain_trie(made_up_rows())


def test_no_conversations_have_no_openings(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_range_minimum_matches_slices():
    values = np.random.default_rng(1).integers(0, 5, 37)
    minima = RangeMinimum(values)
    for start in range(37):
        for bound in range(7):
            right = next((i - 1 for i in range(start + 1, 37) if values[i] < bound), 36)
            left = next((i for i in range(start, -1, -1) if values[i] < bound), -1)
            assert minima.reach_right(np.array([start]), np.array([bound]))[0] == right
            assert left < 0 or minima.reach_left(np.array([start]), np.array([bound]))[0] == left
        assert minima.least(np.array([start]), np.array([36]))[0] == values[start:].min()
