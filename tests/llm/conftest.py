"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Prose, near copies, copies, repeats, and odd cases: null, empty, blank, very long, one symbol, no spaces."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéñß", k=draw.randint(1, 9))) for _ in range(400)]
    found: list[str | None] = []
    for _ in range(40):
        line = [" ".join(draw.choices(words, k=draw.randint(3, 30))) + "." for _ in range(draw.randint(1, 8))]
        found.append("\n".join(line))
    for base in found[:6]:
        changed = (base + " " + " ".join(draw.choices(words, k=60))).split(" ")
        found.append(" ".join(changed))
        changed[len(changed) // 2] = "changed"
        found.append(" ".join(changed))
    found += found[:3]
    found += [None, "", " \n\t ", "one", "a b c d", "the same words again and again " * 40, "x" * 5000,
              " ".join(draw.choices(words, k=30_000)), "first line of text here\n" * 30, "mark ▁ and  two  spaces 😀 "]
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, text, "en", [None, "b", "a", "c"][i % 4], None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
