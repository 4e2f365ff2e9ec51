"""A text quality classifier: a linear support vector machine over naive Bayes ratios.

A text is the set of its n-grams: words, pairs of words, and pairs of word shapes
(``Aa,`` for a capitalised word before a comma) with a mark where a word repeats.
Each n-gram counts as the log of how much likelier it is among texts of label 1
than among those of label 0. A hinge-loss model over these ratios is fitted by dual
coordinate descent; its margins become scores from 0 to 1 by a logistic curve.

All three are fitted on at most ``sample_size`` labelled texts, up to half of them from
each class, chosen by a hash of their ids among the labels that have a text. Their ids
are broadcast, so that training never shuffles a text, whatever the number of labels.

Odd rows: null and empty texts have no n-grams and all get the same score; repeated
rows get equal scores; a document with several labels counts by the lowest. With
labels of one class only, every score is that class; without labels it is 1.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tokens import text_batches
from hedonic.llm.words import split_words
from hedonic.session import cut_lineage

BUCKETS = 1 << 18
SAMPLE_SIZE = 8000
BATCH_BYTES = 1 << 20  # the n-grams of a batch take many times its size
THRESHOLD = 0.3


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(w) for w in words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, one text after the other, and their offsets."""
    words, codes, offsets = split_words(texts)
    shapes = words
    for pattern, mark in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, mark)
    word, shape = _hashes(pc.utf8_lower(words))[codes], _hashes(shapes)[codes]
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    same_text = text[1:] == text[:-1]
    repeats = (codes[1:] == codes[:-1]).astype(np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    features = np.concatenate([
        word * mix, ((word[:-1] * mix + word[1:]) * mix)[same_text],
        ((shape[:-1] * mix + shape[1:] * np.uint64(3) + repeats + np.uint64(1)) * mix)[same_text]])
    owner = np.concatenate([text, text[1:][same_text], text[1:][same_text]])
    keys = np.unique(owner * np.uint64(BUCKETS) + (features >> np.uint64(46)))
    return (keys % BUCKETS).astype(np.int64), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) * BUCKETS)


@dataclass
class Model:
    """``weights`` and ``ratios`` by n-gram bucket, a bias, and the slope and place of the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        size = np.sqrt(1 + np.bincount(text, self.ratios[features] ** 2, len(offsets) - 1))
        return (np.bincount(text, (self.weights * self.ratios)[features], len(offsets) - 1) + self.bias) / size

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*ngrams(texts)) + self.shift, -30, 30)))


def fit_hinge(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, ratios: np.ndarray,
              epochs: int = 12, cost: float = 1.0) -> Model:
    """Dual coordinate descent for the squared hinge loss over unit vectors of ratios; classes weigh the same."""
    sign = np.where(labels == 1, 1.0, -1.0)
    loose = np.where(labels == 1, (labels == 1).mean(), (labels == 0).mean()) / cost
    rows = [features[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    values = [ratios[row] for row in rows]
    sizes = np.array([np.sqrt(1 + v @ v) for v in values])
    weights, bias, dual, order = np.zeros(BUCKETS), 0.0, np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) / sizes[i] - 1 + loose[i] * dual[i]
            moved = max(dual[i] - gradient / (1 + loose[i]), 0.0)
            step, dual[i] = (moved - dual[i]) * sign[i] / sizes[i], moved
            weights[rows[i]] += step * values[i]
            bias += step
    model = Model(weights, ratios, bias)
    margins, line = model.margins(features, offsets), np.array([1.0, 0.0])
    inputs = np.stack([margins, np.ones(len(margins))])
    for _ in range(30):  # Newton's method with a small penalty, so that separable samples stay finite
        chance = 1 / (1 + np.exp(-np.clip(line @ inputs, -30, 30)))
        curve = (inputs * chance * (1 - chance)) @ inputs.T + 0.01 * np.eye(2)
        line = line - np.linalg.solve(curve, inputs @ (chance - labels) + 0.01 * line)
    model.slope, model.shift = float(line[0]), float(line[1])
    return model


def train(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Model:
    """A model of ``labels.quality`` over the texts of ``docs``."""
    known = (labels.where("doc_id is not null and quality in (0, 1)")
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    known = cut_lineage(known)
    # The least hashes of each class: a bounded sample that does not depend on partitions.
    chosen = reduce(DataFrame.unionByName, [
        known.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size // 2) for k in (0, 1)])
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.groupBy("doc_id").agg(F.first("quality").alias("quality"), F.min("text").alias("text")).select(
        "text", "quality").mapInArrow(_sampled, "quality int, buckets binary").toArrow()
    wanted = rows["quality"].to_numpy()
    if len(set(wanted.tolist())) < 2:
        constant = 30.0 if len(wanted) == 0 or wanted[0] == 1 else -30.0
        return Model(np.zeros(BUCKETS), np.zeros(BUCKETS), shift=constant)
    buckets = [np.frombuffer(x, "<i4").astype(np.int64) for x in rows["buckets"].to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in buckets])])
    features, label = np.concatenate(buckets), np.repeat(wanted, np.diff(offsets))
    seen = np.stack([np.bincount(features[label == k], minlength=BUCKETS) for k in (0, 1)])
    shares = (seen + 1) / (seen.sum(axis=1, keepdims=True) + BUCKETS)
    model = fit_hinge(features, offsets, wanted, np.log(shares[1] / shares[0]))
    # The sample holds the classes more evenly than the labels do.
    of_all = {row.quality: row.n for row in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    model.shift += float(np.log(of_all[1] / of_all[0]) - np.log(wanted.sum() / (len(wanted) - wanted.sum())))
    return model


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, BATCH_BYTES):
        features, offsets = ngrams(batch["text"])
        own = [features[a:b].astype("<i4").tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.record_batch([batch["quality"], pa.array(own, pa.binary())], ["quality", "buckets"])


def score(text: Column, model: Model) -> Column:
    """The model's score of a text column."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.scores(b["text"]) for b in text_batches(iter([pa.record_batch([texts], ["text"])]), BATCH_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scored(text)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, never teaches the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % 5 == 0


def train_on_rest(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of the labels of all documents that are not held out."""
    return train(docs, labels.where(~is_held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out, its quality score, and the label that this predicts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_on_rest(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
