"""Phrase counts and scores against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from promoscope.llm.collocations import collocations


def plain_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for length in (1, 2, 3):
                counts[lang].update(tuple(found[i:i + length]) for i in range(len(found) - length + 1))
    results = []
    for lang, times in counts.items():
        frequent = {phrase: a for phrase, a in times.items() if len(phrase) > 1 and a >= least}
        held = {part for phrase, a in frequent.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 2 * a >= frequent[part]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in held:
                score, cut = min((1_000_000 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), times[phrase[:cut]], times[phrase[cut:]]))
        results += [(lang, place, phrase.decode(), -a, left, right, words[lang], -score)
                    for place, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(results)


def made_up_texts():
    draw = random.Random(9)
    vocabulary = ["Über", "the", "THE", "old", "river", "bank", "née", "x" * 300, "a", "b"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "\t ", ", ", ".\n", "\r"])
                                                    for _ in range(draw.randint(0, 60)))) for _ in range(120)]
    return rows + [("en", "New York City")] * 30 + [("en", None), ("en", ""), ("en", " ., "), ("fr", "seul"), ("", "no name " * 20)]


@pytest.mark.parametrize(("shards", "filter_slots", "top"), [(1, 1 << 12, 2000), (3, 1 << 12, 5), (4, 1, 2000)])
def test_collocations_match_plain_counting(spark, shards, filter_slots, top):
    documents = spark.createDataFrame(made_up_texts(), "lang string, text string").repartition(3)
    found = collocations(documents, least=10, top=top, shards=shards, filter_slots=filter_slots)
    assert sorted(map(tuple, found.collect())) == plain_collocations(made_up_texts(), 10, top)


def test_no_documents_have_no_collocations(spark, no_documents):
    assert collocations(no_documents).count() == 0
