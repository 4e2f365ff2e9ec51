"""Near-duplicate documents by fast similarity sketches and exact verification.

A document is its set of word shingles. A sketch of the set is filled in rounds:
each round hashes every shingle to one coordinate and keeps the least value there,
earlier rounds first, and later rounds aim at each coordinate in turn, so that
every coordinate fills however small the set. Sketches cut into bands bring similar
sets together; every link is then confirmed on the full sets.

No pair of a large group is ever a row. Equal sets become one class. Classes that
share a band with the same first class form its family, and a family is split into
chunks of bounded size, each with the first class in it. A task links its chunk
exactly and returns a spanning forest. Where a family has several chunks, classes
that the first pass left apart from the first class are compared with all the
others chunk by chunk, so no link between different texts is lost but for the
chance (below one in a million at the threshold) that two sketches share no band.

Odd rows: null texts and texts without words have no shingles and link with nothing;
a text of fewer words than a shingle is one shingle; repeated rows, and different
texts under one id, are each a row of the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tokens import text_batches
from hedonic.llm.words import split_words
from hedonic.session import cut_lineage

BANDS, ROWS = 48, 6
COORDINATES = BANDS * ROWS
CHUNK_CLASSES, CHUNK_SHINGLES = 1000, 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * MIX


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words."""
    words, codes, offsets = split_words(texts, lower=True)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))[codes]
    runs = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        runs = runs * MIX + hashes[k:k + len(runs)]
    runs = _mixed(runs)
    sets = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        else:  # too short for a shingle: all its words are one, apart from any longer run
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())][:b - a], np.uint64))
    return sets


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates per set; coordinates of two sets agree as often as the sets are similar."""
    out = np.full((len(sets), size), EMPTY)
    open_rows = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    for turn in range(2 * size):
        if not len(open_rows):
            break
        values = np.concatenate([sets[i] for i in open_rows])
        owner = np.repeat(open_rows, [len(sets[i]) for i in open_rows])
        hashed = _mixed(values + np.uint64((turn + 1) * int(MIX) % 2**64))
        place = (hashed % np.uint64(size)).astype(np.int64) if turn < size else np.full(len(values), turn - size)
        ranked = (np.uint64(turn) << np.uint64(48)) | (_mixed(hashed) >> np.uint64(16))
        np.minimum.at(out.reshape(-1), owner * size + place, ranked)
        open_rows = open_rows[(out[open_rows] == EMPTY).any(axis=1)]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and set."""
    bands = sketch.reshape(len(sketch), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sketch), BANDS)).copy()
    for k in range(ROWS):
        keys = _mixed(keys + bands[:, :, k])
    return keys.view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], pa.Array]]:
    """Batches of a few thousand rows with their sets, and a 128-bit class for each set that isn't empty."""
    for batch in text_batches(batches):
        for start in range(0, len(batch), 4096):
            part = batch.slice(start, 4096)
            sets = shingle_sets(part["text"], width)
            yield part, sets, pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())


def _sketched(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, classes in _parts(batches, width):
            keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(sketches(sets)).reshape(-1)), BANDS)
            yield pa.record_batch([part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), classes,
                                   keys.cast(pa.list_(pa.int64()))], ["doc_id", "n_shingles", "class", "bands"])
    return run


def _sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, classes in _parts(batches, width):
            yield pa.record_batch([classes, pa.array([s.tobytes() for s in sets], pa.binary())], ["class", "shingles"])
    return run


def _linked(percent: int) -> Callable:
    """Links the classes of one chunk exactly; returns one link per class joined, not one per pair."""
    def run(chunk: pa.Table) -> pa.Table:
        classes = chunk["class"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in chunk["shingles"].to_pylist()]
        order = np.argsort([c != f for c, f in zip(classes, chunk["first"].to_pylist())], kind="stable")
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        marked, apart, links = np.zeros(codes.max() + 1, np.int64), np.ones(len(sets), bool), []
        for seed in order:
            queue = [seed] if apart[seed] else []
            apart[seed] = False
            while queue:
                one = queue.pop()
                rest = np.flatnonzero(apart & (100 * np.minimum(sizes, sizes[one]) >= percent * np.maximum(sizes, sizes[one])))
                if not len(rest):
                    continue
                marked[codes[offsets[one]:offsets[one + 1]]] = 1
                begins = np.cumsum(sizes[rest]) - sizes[rest]
                at = np.repeat(offsets[rest] - begins, sizes[rest]) + np.arange(sizes[rest].sum())
                shared = np.add.reduceat(marked[codes[at]], begins)
                marked[codes[offsets[one]:offsets[one + 1]]] = 0
                near = rest[100 * shared >= percent * (sizes[rest] + sizes[one] - shared)]
                apart[near] = False
                links += [(classes[one], classes[x]) for x in near]
                queue += near.tolist()
        return pa.table({"a": pa.array([x for x, _ in links], pa.binary()), "b": pa.array([y for _, y in links], pa.binary())})
    return run


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that has a link (columns ``a`` and ``b``).

    Every node moves to its least neighbour, and links between what they moved to
    are left for the next round. Nodes are digests, so that their order is random
    and each round leaves a fraction of them; each is written before the next.
    """
    roots = None
    while True:
        both = links.union(links.select("b", "a"))
        moves = cut_lineage(both.groupBy(F.col("a").alias("from")).agg(F.least(F.min("b"), F.col("from")).alias("to")))
        links = cut_lineage(
            links.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b").where("x != y")
            .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        roots = moves.toDF("node", "root") if roots is None else cut_lineage(
            roots.join(moves, roots["root"] == moves["from"], "left")
            .select("node", F.coalesce("to", "root").alias("root")))
        if links.isEmpty():
            return roots


def _links(docs: DataFrame, sketched: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between classes that connect all that are similar."""
    # One row per class stands for all its copies, one with an id if there is any.
    classes = (sketched.where("class is not null").groupBy("class")
               .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n_shingles", "bands")).alias("one")))
    banded = classes.select("class", F.col("one.n_shingles").alias("n"), F.col("one.doc_id").alias("doc_id"),
                            F.explode("one.bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("class").alias("first"), F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(banded.join(firsts.select("band", "first"), "band")
                          .select("first", "class", "n", "doc_id").distinct())

    # Only documents of classes in a family are read again for their sets, and those that no id can find.
    texts = docs.select("doc_id", "text")
    wanted = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").union(texts.where("doc_id is null"))
    sets = cut_lineage(wanted.select("text").mapInArrow(_sets(width), "class binary, shingles binary")
                       .where("class is not null").dropDuplicates(["class"]))

    sizes = members.groupBy("first").agg(F.ceil(F.greatest(
        F.count("*") / CHUNK_CLASSES, F.sum("n") / CHUNK_SHINGLES)).cast("int").alias("chunks"))
    placed = cut_lineage(members.join(sizes, "first").select(
        "first", "class", "chunks", F.expr("int(pmod(xxhash64(class), chunks))").alias("chunk")))
    # The first class is in every chunk.
    spread = placed.select("first", "class", F.explode(F.when(
        F.col("class") == F.col("first"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("chunk"))).alias("chunk"))
    within = cut_lineage(spread.join(sets, "class").groupBy("first", "chunk").applyInArrow(_linked(percent), "a binary, b binary"))

    # Families of several chunks: what is still apart from the first class meets every other chunk.
    large = placed.where("chunks > 1")
    if large.isEmpty():
        return within
    roots = components(within)
    rooted = (large.join(roots.toDF("class", "root"), "class", "left")
              .join(roots.toDF("first", "first_root"), "first", "left")
              .withColumn("apart", ~F.coalesce("root", "class").eqNullSafe(F.coalesce("first_root", "first"))))
    strays = cut_lineage(rooted.where("apart"))
    blocks = strays.groupBy("first").agg(F.ceil(F.count("*") / CHUNK_CLASSES).cast("int").alias("blocks"))
    moved = strays.join(blocks, "first").select(
        "first", "class", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        F.expr("int(pmod(xxhash64(class, 1), blocks))").alias("block"))
    met = large.join(blocks, "first").select(
        "first", "class", "chunk", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    across = (moved.union(met).distinct().join(sets, "class").groupBy("first", "chunk", "block")
              .applyInArrow(_linked(percent), "a binary, b binary"))
    return within.union(across)


def _grouped(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``n_shingles`` and ``class`` of every row, and ``root`` and ``least`` id of every class; linked classes share a root."""
    sketched = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _sketched(width), "doc_id long, n_shingles long, class binary, bands array<long>"))
    links = cut_lineage(_links(docs, sketched, width, percent))
    classes = sketched.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    if links.isEmpty():
        classes = classes.withColumn("root", F.col("class"))
    else:
        classes = classes.join(components(links).toDF("class", "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    return sketched.select("doc_id", "n_shingles", "class"), classes


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents link where their sets of ``width``-word shingles share ``percent``
    or more of their union. ``component_id`` is the least id that links reach, and
    ``kept`` marks the document that has it.
    """
    rows, classes = _grouped(docs, width, percent)
    reached = classes.join(classes.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("class", "component_id")
    return (rows.join(reached, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _class_of(text: Column, width: int) -> Column:
    @F.arrow_udf("binary")
    def classes(texts: pa.Array) -> pa.Array:
        found = [part for _, _, part in _parts(iter([pa.record_batch([texts], ["text"])]), width)]
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())
    return classes(text)


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the least id.

    Repeated rows of that document become one; different texts under one id are
    documents of their own. Rows without an id are kept.
    """
    rows, classes = _grouped(docs, width, percent)
    rows = rows.where("doc_id is not null")
    first = classes.where("least is not null").groupBy("root").agg(F.min(F.struct(F.col("least").alias("doc_id"), "class")).alias("one")).select("one.*")
    kept = cut_lineage(first.unionByName(rows.where("class is null").select("doc_id", "class").distinct()))
    text = F.coalesce("class", F.lit(b""))
    shared = cut_lineage(rows.groupBy("doc_id").agg((F.min(text) != F.max(text)).alias("shared")).where("shared").select("doc_id"))
    named = docs.where("doc_id is not null")
    out = named.join(kept.select("doc_id").distinct(), "doc_id", "left_semi")
    if shared.isEmpty():
        return out.dropDuplicates(["doc_id"]).select(docs.columns).unionByName(docs.where("doc_id is null"))
    # Only where an id stands for several texts does a row need its text to tell whether it stays.
    several = named.join(shared, "doc_id", "left_semi").withColumn("#class", _class_of(F.col("text"), width)).dropDuplicates(["doc_id", "#class"])
    chosen = kept.select(F.col("doc_id").alias("#id"), F.col("class").alias("#kept"))
    several = several.join(chosen, (F.col("doc_id") == F.col("#id")) & F.col("#class").eqNullSafe(F.col("#kept")), "left_semi")
    out = out.join(shared, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)
    return out.unionByName(several.select(docs.columns)).unionByName(docs.where("doc_id is null"))


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)
