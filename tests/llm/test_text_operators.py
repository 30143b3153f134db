"""Line cleaning, mixing, classifier, piece encoding and fingerprints on small texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from promoscope.llm import fingerprints, line_cleaning, mixing, quality_classifier, sentencepiece_spans
from promoscope.llm.line_cleaning import clean_lines
from promoscope.llm.mixing import mix
from promoscope.llm.quality_classifier import train

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated, times = set(), Counter(runs)
    for i, run in enumerate(runs):
        if times[run] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_line_cleaning_measures_match_a_plain_count(documents, texts):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = line_cleaning.clean_lines(documents).select("doc_id", *columns).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == dict(enumerate(map(measures, texts)))


def test_failed_lines_go_and_texts_that_lose_most_are_rejected(spark):
    prose = "This sentence of the example has ten words in all. " * 3
    rows = [
        (1, prose.replace("ten", "10") + "\nHome | News | Shop | Help\nAll rights reserved.\nno end", True),
        (2, "a few good words.\n" + "Menu | Shop | Help | More " * 10, False),
        (3, "BUY!! NOW!! ONLY!! TODAY!! " * 8, False),
    ]
    texts = [(i, " ".join(f"{word}" for word in text.split(" ")), kept) for i, text, kept in rows]
    found = line_cleaning.clean_lines(spark.createDataFrame(texts, "doc_id long, text string, expected boolean"))
    by_id = {row.doc_id: row for row in found.collect()}
    assert by_id[1].clean_text == prose.replace("ten", "10")
    assert not by_id[2].kept and not by_id[3].kept


def test_shares_stop_at_three_times_a_source():
    targets = mixing.share_out({"a": 10, "b": 100, None: 100}, {"a": 5, "b": 2, None: 1})
    assert targets == {"a": 30.0, "b": 120.0, None: 60.0}


def test_sainte_lague_takes_the_highest_quotients():
    votes, most = np.array([53.0, 24.0, 23.0, 0.0]), np.full(4, 100)
    for seats in range(0, 40):
        expected = np.zeros(4, int)
        for _ in range(seats):
            expected[np.argmax(votes / (2 * expected + 1))] += 1
        assert mixing.sainte_lague(votes, seats, most).tolist() == expected.tolist()


def test_mix_meets_targets_and_never_takes_a_document_four_times(documents, no_documents):
    found = mixing.mix(documents, block_words=4, shard_words=10_000).collect()
    assert len(found) == documents.count()
    taken = Counter()
    for row in found:
        assert 0 <= row.taken <= 3 * row["size"]
        taken[row.source, row.target] += row.taken
    assert len(taken) == 4
    for (_, target), words in taken.items():
        assert abs(words - target) <= 4 * 8
    again = mixing.mix(documents.repartition(7), block_words=4, shard_words=10_000)
    assert {(r.doc_id, r.taken) for r in again.collect()} == {(r.doc_id, r.taken) for r in found}
    assert mixing.mix(no_documents).count() == 0


@pytest.mark.parametrize("weight", [0.001, 0.003, 0.007, 1.0])
def test_small_sources_of_short_texts_meet_their_targets_on_many_shards(spark, weight):
    # Made-up texts: 60 of ten words beside 2000 of a hundred, in about 400 shards.
    is_small = F.col("id") < 60
    texts = spark.range(2060).select(
        F.col("id").alias("doc_id"), F.when(is_small, "small").otherwise("large").alias("source"),
        F.when(is_small, "w " * 10).otherwise("w " * 100).alias("text"))
    found = mixing.mix(texts, {"small": weight, "large": 1.0}, shard_words=500).collect()
    assert len(found) == 2060 and all(row.taken <= 3 * row["size"] for row in found)
    for source in ("small", "large"):
        rows = [row for row in found if row.source == source]
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 32
        # Whole texts of a source are taken equally often, or some once more.
        whole = {row.taken // row["size"] for row in rows if row.taken % row["size"] == 0}
        assert max(whole) - min(whole) <= 1


def test_mixed_texts_hold_the_words_taken(documents):
    planned = dict(mixing.mix(documents).select("doc_id", "taken").collect())
    held = Counter()
    for row in mixing.mixed_documents(documents).collect():
        held[row.doc_id] += len(WORD.findall(row.text))
    assert held == {i: n for i, n in planned.items() if n}


def test_classifier_learns_grades_and_ordered_thresholds(spark):
    # Made-up language: documents with more "bad" words have lower grades.
    draw = np.random.default_rng(5)
    rows = []
    for i in range(600):
        grade = int(draw.integers(0, 3))
        words = [f"w{n}" for n in draw.integers(0, 200, 40)] + ["awful", "dreadful"][:2 - grade]
        rows.append((i, " ".join(draw.permutation(words)), grade))
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality_classifier.train(table.where("doc_id < 400"), table.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    judged = table.where("doc_id >= 400").select("grade", quality_classifier.judge(model, F.col("text")).alias("j"))
    right = [round(row.j.expected_grade) == row.grade for row in judged.collect()]
    assert np.mean(right) > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("?!",), ("w1",)], "text string")
    assert odd.select(quality_classifier.judge(model, F.col("text")).alias("j")).where("j.top_probability >= 0").count() == 4


def model_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_match_the_library_and_cover_the_text(documents, texts):
    model = sentencepiece_spans.read_model(model_path())
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    clashing = documents.withColumn("decoded", F.lit(1))
    for row in sentencepiece_spans.encoded_documents(clashing, model).collect():
        text = texts[row.doc_id] or ""
        assert row.piece_ids == library.encode(text, add_eos=True)
        assert row.decoded == library.decode(row.piece_ids)
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(row.piece_starts, row.piece_ends)) == data


def test_ids_digest(documents, texts):
    model = sentencepiece_spans.read_model(model_path())
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in sentencepiece_spans.encoding_digest(documents, model).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_normalising_by_character_map_matches_the_library(rule, texts):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True,
                                                    remove_extra_whitespaces=False)
    spec = {number: value for number, value, _ in sentencepiece_spans._fields(library.serialized_normalizer_spec())}
    encoder = object.__new__(sentencepiece_spans.SpanEncoder)
    encoder.map = sentencepiece_spans.CharacterMap(spec[2])
    encoder.leading_space, encoder.squeeze, encoder.mark_spaces = True, False, True
    for text in ["ﬁve Ａ１ ½ ① ｶﾞ é", *[t[:2000] for t in texts if t]]:
        normal, source = encoder.normalise(text)
        expected, offsets = library.normalize(text, with_offsets=True)
        assert normal == expected
        begins = np.cumsum([0] + [len(c.encode()) for c in normal])
        assert [len(text.encode()[:source[b]].decode()) for b in begins] == list(offsets)


def prints(texts: list[str | None]) -> list[str]:
    return next(fingerprints._fingerprints(iter([pa.array(texts, pa.string())]))).to_pylist()


def test_fingerprints_follow_the_text_not_its_place(documents, texts):
    found = dict(documents.select("doc_id", fingerprints.fingerprint(F.col("text"))).collect())
    assert [found[i] for i in range(len(texts))] == prints(texts)
    long_text = max((t for t in texts if t), key=len)[:20_000]
    moved = "an unrelated beginning " + long_text
    a, b = prints([long_text, moved])
    alike = next(fingerprints._likeness(iter([(pa.array([a]), pa.array([b]))]))).to_pylist()
    assert alike[0] > 0.9


def test_equal_passages_fall_into_equal_phrases():
    random = np.random.default_rng(2)
    shared = random.integers(97, 107, 3000).astype(np.uint8).tobytes().decode()
    block = next(fingerprints.text_blocks(pa.array([shared, "some other words" + shared])))
    names, bounds = fingerprints._phrases(*fingerprints._first_symbols(block))
    first, second = names[:bounds[1]], names[bounds[1]:]
    # Only a few phrases at the ends may differ.
    assert set(first[8:-8]) <= set(second)
    assert len(first) > 3000 / 12


def test_likeness_of_empty_and_equal_texts():
    a, b = prints(["", "some words of a text that is long enough"])
    pairs = (pa.array([a, a, b, None]), pa.array([a, b, b, b]))
    assert next(fingerprints._likeness(iter([pairs]))).to_pylist() == [1.0, 0.0, 1.0, 0.0]


def test_lines_of_other_scripts_are_kept(spark):
    """Plain sentences, made up for the test; the Thai one has a space after each phrase."""
    prose = {
        "hi": "नदी वसंत में फिर बढ़ गई और शहर ने अपना बाज़ार पहाड़ी पर लगा दिया क्योंकि नीचे की सड़कें पानी में डूब गई थीं।",
        "ar": "ارتفع النهر مرة أخرى في الربيع ونقلت المدينة سوقها إلى أعلى التل لأن الشوارع المنخفضة كانت مغمورة بالمياه، فهل يعود الناس قريبا إلى بيوتهم؟",
        "ur": "بہار میں دریا پھر چڑھ گیا اور شہر نے اپنا بازار پہاڑی پر لگا لیا کیونکہ نیچے کی گلیاں پانی میں ڈوبی ہوئی تھیں۔",
        "th": "แม่น้ำ สูงขึ้น อีกครั้ง ใน ฤดูใบไม้ผลิ และ เมือง ก็ ย้าย ตลาด ขึ้น ไป บน เนินเขา เพราะ ถนน ด้าน ล่าง จม อยู่ ใต้ น้ำ",
    }
    rows = [(lang, f"{text}\nMenu | Home | Contact") for lang, text in prose.items()]
    found = {row.lang: row for row in clean_lines(spark.createDataFrame(rows, "lang string, text string")).collect()}
    assert all(found[lang].kept and found[lang].clean_text == text for lang, text in prose.items())


def test_repeated_rows_fill_their_source_target(spark):
    rows = [(7, "a b c d e f g h i j k l m n o", "same")] * 1000 + [(i, "w " * 200, "large") for i in range(100, 3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    for shard_words in (250_000, 1000):
        taken = mix(documents, shard_words=shard_words).groupBy("source").agg(
            F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max(F.col("taken") / F.col("size")).alias("most"))
        assert all(abs(row.taken - row.target) <= 32 and row.most <= 3 for row in taken.collect())


def test_without_ratings_all_documents_are_kept(spark, documents, no_documents):
    ratings = spark.createDataFrame([], "doc_id long, grade int")
    assert train(documents, ratings) is None and train(no_documents, ratings) is None
