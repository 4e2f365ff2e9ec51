"""Packing of token ids into training sequences with minimum bin slack.

A document is cut into full sequences; what remains of it, shorter than a
sequence, waits in a pool. The pool is emptied one sequence at a time: the longest
remainder goes in first, and a subset-sum table over the remaining lengths, kept as
the bits of one integer, tells the fullest sequence that the others can complete.
Walking back through the table gives how many of each length to take. Where no
choice fills a sequence, one more remainder is cut to fill it.

Each task packs what it reads, holding one pool of bounded size, so nothing is
shuffled and a large group of equal documents weighs on no task. Only the last
sequence of a task can have padding.

Odd rows: a null text is an empty one, and an empty text is its end id alone;
repeated rows are packed each on their own; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tokens import encoder, read_tokenizer, text_batches

POOL_SIZE = 8192
ROWS_AT_ONCE = 4096
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
# A task numbers its sequences from its own multiple of this.
TASK_STRIDE = 1 << 36


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Which lengths, and how many of each, fill ``capacity`` best, the longest among them.

    ``counts`` holds how many pieces there are of each length, none longer than
    ``capacity``. Bit s of ``sums`` says that some choice so far adds up to s.
    """
    lengths = sorted((n for n, count in counts.items() if count), reverse=True)
    sums, tried, full = 1 << lengths[0], [], 1 << capacity
    for length in lengths:
        left, copies = min(counts[length] - (length == lengths[0]), capacity // length), 1
        while left > 0 and not sums & full:
            copies = min(copies, left)
            tried.append((sums, length, copies))
            sums |= (sums << copies * length) & ((full << 1) - 1)
            left, copies = left - copies, copies * 2
        if sums & full:
            break
    taken, total = defaultdict(int, {lengths[0]: 1}), sums.bit_length() - 1
    for before, length, copies in reversed(tried):
        if not before >> total & 1:
            taken[length] += copies
            total -= copies * length
    return dict(taken)


class Pool:
    """Remainders by length, and the sequences that they fill."""

    def __init__(self, capacity: int):
        self.capacity, self.size, self.tokens = capacity, 0, 0
        self.pieces: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc: tuple, start: int, ids: np.ndarray) -> None:
        self.pieces[len(ids)].append((doc, start, ids))
        self.size, self.tokens = self.size + 1, self.tokens + len(ids)

    def _take(self, length: int) -> tuple:
        self.size, self.tokens = self.size - 1, self.tokens - length
        return self.pieces[length].pop()

    def sequences(self, last: bool) -> Iterator[list[tuple]]:
        """Full sequences while there are any; with ``last``, also one of what is left."""
        while self.tokens >= self.capacity or last and self.size:
            choice = fullest({n: len(pieces) for n, pieces in self.pieces.items()}, self.capacity)
            slack = self.capacity - sum(n * count for n, count in choice.items())
            # The same choice serves for as long as its lengths last.
            for _ in range(min(len(self.pieces[n]) // count for n, count in choice.items())):
                chosen = [self._take(n) for n, count in choice.items() for _ in range(count)]
                longer = [n for n, pieces in self.pieces.items() if n > slack and pieces] if slack else []
                if longer:
                    doc, start, ids = self._take(min(longer))
                    chosen.append((doc, start, ids[:slack]))
                    self.add(doc, start + slack, ids[slack:])
                yield chosen
                if longer:
                    break


def _pack(definition: str, end_id: int, capacity: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Sequences as lists of (document, start, ids); a document is its id and its number of tokens."""
        pool = Pool(capacity)
        for batch in text_batches(batches):
            ids, offsets = encoder(definition).encode(batch["text"])
            for doc_id, begin, end in zip(batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[begin:end], np.uint32(end_id))
                doc, whole = (doc_id, len(own)), len(own) // capacity * capacity
                for start in range(0, whole, capacity):
                    yield [(doc, start, own[start:start + capacity])]
                if whole < len(own):
                    pool.add(doc, whole, own[whole:].copy())
            if pool.size >= POOL_SIZE:
                yield from pool.sequences(last=False)
        yield from pool.sequences(last=True)

    def columns(pieces: list[tuple]) -> pa.RecordBatch:
        docs, starts, ids, sequences, offsets = zip(*pieces)
        lengths = np.array([len(x) for x in ids])
        ends = np.concatenate([[0], np.cumsum(lengths) * 4]).astype(np.int32)
        data = np.concatenate(ids).astype("<u4")
        return pa.record_batch([
            pa.array([d[0] for d in docs], pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
            pa.array([d[1] for d in docs], pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
            pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(data)]),
        ], names=[field.split()[0] for field in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, number = [], TaskContext.get().partitionId() * TASK_STRIDE
        for number, sequence in enumerate(rows(batches), number):
            offset = 0
            for doc, start, ids in sequence:
                pieces.append((doc, start, ids, number, offset))
                offset += len(ids)
            if len(pieces) >= ROWS_AT_ONCE:
                yield columns(pieces)
                pieces = []
        if pieces:
            yield columns(pieces)

    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Pieces of the documents' token ids, each with its place in a sequence of at most ``capacity`` ids.

    ``tokenizer`` is a tokenizer file; ``end_id`` closes each document. Per piece:
    ``doc_id``, ``start`` in its document, ``length``, ``doc_tokens``, ``sequence_id``
    (unique, not consecutive), ``offset`` in the sequence, and ``ids`` as little-endian
    unsigned 32-bit integers. To get the sequences, order the pieces by ``offset``
    within ``sequence_id``.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(read_tokenizer(tokenizer), end_id, capacity), SCHEMA)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of the ids."""
    return pack(docs, tokenizer).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                        "doc_tokens", "sequence_id", "offset")


def packing_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents with the byte-level vocabulary of ``tokenizer_dir`` (TOKENIZER_DIR by default)."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
