"""Quality classifier for graded ratings: ordinal regression on hashed text.

A document's score is a weighted sum of its hashed features. One set of
weights serves all grades; ordered thresholds cut the score into grades, so
``P(grade <= k) = sigmoid(threshold[k] - score)``. The model gives an expected
grade and the probability of the top grades, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm.text_hashing import TextBlock, text_blocks, word_hashes

FEATURE_BITS = 18
# Weight of a word form's share of the text against the presence of a word.
_SHARE_SCALE = 8.0


def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case of every byte, which bytes stand outside words, and each byte's kind."""
    byte = np.arange(256, dtype=np.uint8)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    digit = (byte >= 48) & (byte <= 57)
    fold = np.where(upper, byte + 32, byte).astype(np.uint8)
    kind = byte.copy()
    kind[lower | (byte >= 128)] = ord("a")
    kind[upper] = ord("A")
    kind[digit] = ord("0")
    return fold, ~(upper | lower | digit | (byte >= 128)), kind


_FOLD, _OUTSIDE, _KIND = _character_tables()


def _forms(block: TextBlock) -> TextBlock:
    """The block with each word reduced to its form: ``Word,`` becomes ``Aa,`` and ``BUY!!`` becomes ``A!``."""
    kinds = _KIND[block.data]
    keep = np.ones(len(kinds), bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
    return TextBlock(kinds[keep], np.concatenate([[0], np.cumsum(keep)])[block.bounds])


def _counted(hashes: np.ndarray, bounds: np.ndarray, field: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and count of each distinct feature of each text."""
    feature = ((hashes + np.uint64(field)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, counts = np.unique((text << FEATURE_BITS) | feature, return_counts=True)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1), counts


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, feature, value)`` of every feature of the block's texts.

    Features are the distinct lower-case words, each word form's share of the
    text, and the share of words that repeat the word before them.
    """
    words, bounds = word_hashes(block, _FOLD, _OUTSIDE)
    text, word, _ = _counted(words, bounds, 0)
    forms, form_bounds = word_hashes(_forms(block))
    form_text, form, count = _counted(forms, form_bounds, 1)
    n_forms, n_words = np.maximum(np.diff(form_bounds), 1), np.diff(bounds)
    again = np.zeros(len(words) + 1, np.int64)
    again[2:] = np.cumsum(words[1:] == words[:-1])
    # Texts without words or with one have nothing to repeat.
    repeats = np.where(n_words > 1, again[bounds[1:]] - again[np.minimum(bounds[:-1] + 1, len(words))], 0)
    return (
        np.concatenate([text, form_text, np.arange(len(block))]),
        np.concatenate([word, form, np.zeros(len(block), np.int64)]),
        np.concatenate([np.ones(len(text)), _SHARE_SCALE * count / n_forms[form_text],
                        _SHARE_SCALE * repeats / np.maximum(n_words, 1)]).astype(np.float32),
    )


@dataclass
class OrdinalModel:
    """Feature weights and the rising thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for every score (rows) and threshold ``k`` (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -40, 40)))

    def scores(self, block: TextBlock) -> np.ndarray:
        text, feature, value = features(block)
        return np.bincount(text, self.weights[feature] * value, len(block))


def fit(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray,
        steps: int = 200, rate: float = 0.1, penalty: float = 3e-4, smoothing: float = 3.0) -> OrdinalModel:
    """Penalised maximum-likelihood weights and thresholds for graded texts.

    Features are scaled by how much more often (as a log ratio) they occur
    below the top grade than in it; ``smoothing`` keeps rare features near
    zero and those near even are left out. Grades that no text has are allowed.
    """
    n, size, top = len(grades), 1 << FEATURE_BITS, max(int(grades.max(initial=0)), 1)
    best = grades == top
    odds = max(best.sum(), 1) / max((~best).sum(), 1)
    among_best = np.bincount(feature, value * best[text], size)
    among_rest = np.bincount(feature, value, size) - among_best
    ratio = np.log((among_rest + smoothing) * odds / (among_best + smoothing * odds))
    used = np.flatnonzero(np.abs(ratio) > 0.5)
    held = np.isin(feature, used)
    text, at = text[held], np.searchsorted(used, feature[held])
    value = value[held] * ratio[used][at]

    # Parameters: weights, the first threshold, logarithms of the gaps to the next ones.
    params = np.concatenate([np.zeros(len(used)), [-4.0], np.full(top - 1, 1.5)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    row, cut = np.arange(n), np.arange(top)
    for step in range(1, steps + 1):
        gaps = np.exp(params[len(used) + 1:])
        thresholds = params[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)])
        above = OrdinalModel(params, thresholds).at_least(np.bincount(text, params[at] * value, n))
        tails = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        chance = np.maximum(tails[row, grades] - tails[row, grades + 1], 1e-9)
        by_score = 1 - tails[row, grades] - tails[row, grades + 1]
        slope = above * (1 - above) / chance[:, None]
        by_cut = ((cut == grades[:, None]) * slope - (cut == grades[:, None] - 1) * slope).sum(axis=0)
        gradient = np.concatenate([
            np.bincount(at, by_score[text] * value, len(used)), [by_cut.sum()],
            [by_cut[k + 1:].sum() * gaps[k] for k in range(top - 1)],
        ]) / n
        gradient[:len(used)] -= penalty * params[:len(used)]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        params += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(size, np.float32)
    weights[used] = params[:len(used)] * ratio[used]
    return OrdinalModel(weights, thresholds)


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for block in text_blocks(batch.column("text")):
            text, feature, value = features(block)
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(len(block) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("grade").slice(first, len(block)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(feature[order].astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(value[order].astype(np.float32))),
            ], ["grade", "feature", "value"])
            first += len(block)


def train(documents: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          grade_col: str = "grade", most_ratings: int = 12_000) -> OrdinalModel | None:
    """Fit the classifier to rated documents; None if no document is rated.

    ``ratings`` holds ids and whole-number grades from 0 up; rows with a null
    are left out. At most ``most_ratings`` of them are used, chosen by a hash
    of the id, so the model's memory does not grow with the corpus.
    """
    sample = (
        ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
        .orderBy(F.xxhash64("id"), "grade").limit(most_ratings)
    )
    found = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "id").select("grade", "text")
        .mapInArrow(_sampled_features, "grade int, feature array<int>, value array<float>").toArrow().combine_chunks()
    )
    if not len(found):
        return None
    feature, value = (found.column(c).combine_chunks() for c in ("feature", "value"))
    sizes = np.diff(feature.offsets.to_numpy())
    return fit(np.repeat(np.arange(len(found)), sizes), feature.values.to_numpy().astype(np.int64),
               value.values.to_numpy().astype(float), found.column("grade").to_numpy())


def _scored(model: OrdinalModel):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            tails = np.concatenate([np.zeros((0, len(model.thresholds))),
                                    *(model.at_least(model.scores(b)) for b in text_blocks(column))])
            yield pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                                             ["expected_grade", "top_probability"])
    return run


def judge(model: OrdinalModel, text: Column) -> Column:
    """A struct of ``expected_grade`` and ``top_probability`` (the chance of the top grade) for a text.

    A null or empty text has no features: its grade follows from the thresholds alone.
    """
    return F.arrow_udf(_scored(model), "expected_grade double, top_probability double")(text)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2: one point for good quality, one for text that is not toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def graded_documents(spark: SparkSession, sf_dir: str, documents: DataFrame | None = None,
                     least_probability: float = 0.8) -> DataFrame:
    """The documents with the classifier's judgement and whether they are kept.

    A document is kept when the top grade, good and not toxic, has a
    probability of ``least_probability`` or more. Columns of ``documents``
    that are named like the new ones are replaced. Without any rated document
    there is nothing to judge by: grades are null and all documents are kept.
    An empty table stays empty.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet") if documents is None else documents
    model = train(documents, grades_from_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    names = [c for c in documents.columns if c not in ("expected_grade", "top_probability", "kept")]
    if model is None:
        unknown = F.lit(None).cast("double")
        return documents.select(*names, unknown.alias("expected_grade"), unknown.alias("top_probability"), F.lit(True).alias("kept"))
    judged = documents.withColumn("_judgement", judge(model, F.col("text")))
    return judged.select(*names, "_judgement.*",
                         (F.col("_judgement.top_probability") >= least_probability).alias("kept"))


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade, top-grade probability and selection of every document."""
    return graded_documents(spark, sf_dir).select("doc_id", "expected_grade", "top_probability", "kept")
