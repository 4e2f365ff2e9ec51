"""A compressed store of token ids, in document order.

A store is a Parquet table of pages. A page holds whole documents: their ids and
lengths, and the token ids as blocks, one after the other. Each block is a header of
three little-endian unsigned 32-bit integers (ids, bytes of code, and the CRC-32 of the
ids as such integers) and its code from :mod:`hedonic.llm.range_coder`; it can be
checked and decoded without any other. Pages carry the number of their task and the ids
before them in it, so that a document's place in the whole store is one sum away.

Odd rows: a null text is an empty one, and an empty text is its end id alone;
documents of equal id lie next to each other in the order of their texts, rows without
an id come first. Damaged blocks raise an error.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.llm import range_coder
from hedonic.llm.tokens import encoder, read_tokenizer, text_batches
from hedonic.session import stage_path

HEADER = struct.Struct("<III")
PAGE_IDS = 1 << 18
# Ids coded side by side; what a task holds in memory follows from it.
HELD_IDS = range_coder.LANES * range_coder.BLOCK_IDS
PAGES = "task int, before long, n_ids long, doc_ids array<long>, lengths array<long>, blocks binary"


def pack_blocks(pages: list[np.ndarray]) -> list[bytes]:
    """The blocks of each page of ids; all are coded side by side."""
    size = range_coder.BLOCK_IDS
    parts = [page[i:i + size].astype("<u4") for page in pages for i in range(0, len(page), size)]
    coded = iter([HEADER.pack(len(p), len(c), zlib.crc32(p.tobytes())) + c for p, c in zip(parts, range_coder.encode(parts))])
    return [b"".join(next(coded) for _ in range(0, len(page), size)) for page in pages]


def read_blocks(pages: list[bytes]) -> list[np.ndarray]:
    """The ids of each page."""
    sizes, codes, sums, counts = [], [], [], []
    for page in pages:
        at, before = 0, len(codes)
        while at < len(page):
            n, length, checksum = HEADER.unpack_from(page, at)
            at += HEADER.size + length
            sizes.append(n), codes.append(page[at - length:at]), sums.append(checksum)
        counts.append(len(codes) - before)
    blocks = range_coder.decode(codes, sizes)
    if any(zlib.crc32(b.astype("<u4").tobytes()) != checksum for b, checksum in zip(blocks, sums)):
        raise ValueError("a block of token ids is damaged")
    found = iter(blocks)
    return [np.concatenate([np.zeros(0, np.uint32), *(next(found) for _ in range(n))]) for n in counts]


def _encoded(definition: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before, held, held_ids = TaskContext.get().partitionId(), 0, [], 0
        page: tuple[list, list] = ([], [])

        def written() -> pa.RecordBatch:
            nonlocal before, held, held_ids
            blocks = pack_blocks([np.concatenate(ids) for _, ids in held])
            sizes = np.array([sum(map(len, ids)) for _, ids in held])
            starts = before + np.cumsum(sizes) - sizes
            columns = [[task] * len(held), starts, sizes, [docs for docs, _ in held],
                       [[len(x) for x in ids] for _, ids in held], blocks]
            before, held, held_ids = before + int(sizes.sum()), [], 0
            types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in PAGES.split(", ")])

        size = 0
        for batch in text_batches(batches):
            ids, offsets = encoder(definition).encode(batch["text"])
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                page[0].append(doc_id)
                page[1].append(np.append(ids[a:b], np.uint32(end_id)))
                size += b - a + 1
                if size >= PAGE_IDS:
                    held.append(page)
                    held_ids, size, page = held_ids + size, 0, ([], [])
                    if held_ids >= HELD_IDS:
                        yield written()
        if page[0]:
            held.append(page)
        if held:
            yield written()

    return run


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Writes the token ids of ``docs`` to a new store at ``path``, ``end_id`` after each document."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encoded(read_tokenizer(tokenizer), end_id), PAGES).write.parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group = max(HELD_IDS // PAGE_IDS, 1)
    for batch in batches:
        for at in range(0, len(batch), group):
            part = batch.slice(at, group)
            for docs, lengths, start, ids in zip(part["doc_ids"].to_pylist(), part["lengths"].to_pylist(),
                                                 part["start"].to_pylist(), read_blocks(part["blocks"].to_pylist())):
                ends = np.cumsum(lengths)
                own = [x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])]
                yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()),
                                       pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document of a store."""
    pages = spark.read.schema(PAGES).parquet(path)
    # One row per task that wrote the store.
    tasks = pages.groupBy("task").agg(F.sum("n_ids").alias("own")).withColumn(
        "base", F.sum("own").over(Window.orderBy("task")) - F.col("own")).select("task", "base")
    placed = pages.join(F.broadcast(tasks), "task").withColumn("start", F.col("base") + F.col("before"))
    return placed.select("doc_ids", "lengths", "start", "blocks").mapInArrow(
        _decoded, "doc_id long, start long, n_tokens long, ids binary")


def token_store_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Stores the ids of all documents, reads them back, and gives each document's place and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = stage_path(spark, "token_store", "pages")
    write_store(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
