"""Importance resampling: draw the documents that look most like a target collection.

A document's features are its runs of one to three words, hashed into buckets by CRC-32.
A bucket's gain is the log of how much more frequent it is in the target texts than in
the documents; a document's weight is the sum of its features' gains. Adding a Gumbel
number to each weight and taking the highest sums draws documents without replacement
with chances in proportion to the exponential of their weights.

No run of words is ever built or hashed on its own. Each text is scanned once, with its
words set apart by single spaces, and the checksum up to the end of every word is stored.
A checksum is linear over bits: shifting the one of everything before a run by the run's
length, and cancelling it from the one at the run's end, leaves the checksum of the run.

Ranks are counted in ranges of scores, so that no task orders all documents.

Odd rows: null texts, and texts without words, have no features and weight 0; repeated
rows are documents of their own; without documents the result is empty; without target
texts every gain compares with an even spread. Other columns are not read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm.tokens import text_batches
from hedonic.session import cut_lineage

BUCKETS = 10000
LONGEST_RUN = 3
BATCH_BYTES = 1 << 20
LEAST_WORDS, PERCENT, SEED = 20, 5, 42

# Lower-cases A-Z, and turns ASCII characters other than letters and digits into spaces.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """``[digit, value, byte, bits]``: what ``bits`` in a byte of a checksum become when ``value * 256**digit`` zero bytes follow."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)  # one byte into an empty register
    table = np.zeros((4, 256, 4, 256), np.uint32)
    table[:, 0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for digit in range(4):
        for value in range(1, 256):
            before = table[digit, value - 1]
            if digit == 0:
                table[0, value] = (before >> np.uint32(8)) ^ one[before & np.uint32(255)]
            else:  # 256 steps of the digit below: its last entry, and one more step
                table[digit, value] = _look_up(table[digit - 1, 1:2], np.zeros(before.shape, np.int64), _look_up(
                    table[digit - 1, 255:], np.zeros(before.shape, np.int64), before))
    return table


def _look_up(table: np.ndarray, value: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    out = np.zeros_like(checksums)
    for byte in range(4):
        out ^= table[value, byte, (checksums >> np.uint32(8 * byte)) & np.uint32(255)]
    return out


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each checksum contributes to that of the same bytes with ``length`` bytes after them."""
    table, out = _shifts(), _look_up(_shifts()[0], lengths & 255, checksums)
    for digit in range(1, 4):
        value = lengths >> (8 * digit)
        far = np.flatnonzero(value)
        if not len(far):
            break
        out[far] = _look_up(table[digit], value[far] & 255, out[far])
    return out


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of the texts, the text it belongs to, and each text's number of words."""
    words = [(text or b"").translate(PLAIN).split() for text in texts.cast(pa.large_binary()).to_pylist()]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    flat = [b" " + word for text in words for word in text]
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    # Checksums of all there is up to the end of each word, and up to its start.
    ends = np.fromiter(accumulate(flat, lambda before, word: zlib.crc32(word, before), initial=0), np.uint32, len(flat) + 1)
    starts = shifted(ends[:-1], np.ones(len(flat), np.int64)) ^ np.uint32(zlib.crc32(b" "))
    ends, end_at = ends[1:], np.cumsum(lengths)
    start_at = end_at - lengths + 1
    owner = np.repeat(np.arange(len(words)), n_words)
    found, owners = [], []
    for more in range(LONGEST_RUN):
        first = np.flatnonzero(owner[:max(len(owner) - more, 0)] == owner[more:])
        last = first + more
        found.append(ends[last] ^ shifted(starts[first], end_at[last] - start_at[first]))
        owners.append(owner[first])
    return np.concatenate(found) % BUCKETS, np.concatenate(owners), n_words


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in text_batches(batches, BATCH_BYTES):
        counts += np.bincount(features(batch["text"])[0], minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (column ``text``) each bucket holds."""
    found = texts.select("text").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)  # at most one row per bucket reaches the driver
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """A whole number per bucket: 1000 times the log of its frequency in ``target`` over that in ``docs``, rounded down."""
    source, wanted = bucket_counts(docs).tolist(), bucket_counts(target).tolist()
    all_source, all_wanted = float(sum(source) + BUCKETS), float(sum(wanted) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_wanted))) for s, t in zip(source, wanted)], np.int64)


def _weighed(gain: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            buckets, owner, n_words = features(batch["text"])
            weight = np.zeros(len(batch), np.int64)
            np.add.at(weight, owner, gain[buckets])
            yield pa.record_batch([batch["doc_id"], pa.array(n_words), pa.array(np.bincount(owner, minlength=len(batch)).astype(np.int64)),
                                   pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel number, rounded down, from a hash of the seed and the id (a null id counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` numbers the drawn ones, ``percent`` of all with at least ``least_words`` words,
    from the highest score (ties: smaller id); it is null for the others.
    """
    weighed = docs.select("doc_id", "text").mapInArrow(_weighed(gains(docs, target)), "doc_id long, n_words long, n_features long, weight long")
    # Written first, because dealing rows into ranges reads them twice.
    scored = cut_lineage(weighed).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)).withColumn("short", F.col("n_words") < least_words)
    order = [F.col("short"), F.desc("score"), F.col("doc_id")]
    # Ranges of documents in order; written, so that every later step sees the same ranges.
    ranged = cut_lineage(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    counts = cut_lineage(ranged.groupBy("range").agg(F.count("*").alias("n"), F.count_if(~F.col("short")).alias("long_enough")))
    drawn = percent * (counts.agg(F.sum("long_enough")).first()[0] or 0) // 100
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))  # one row per range
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    return ranged.join(F.broadcast(before), "range").withColumn("place", place).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark texts, and the ranks of those drawn."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
