"""A training mix of several sources at target weights, as a low-discrepancy schedule.

Each source's documents are laid end to end in shuffled order and cut into blocks of
equally many words. The mix is a row of slots, each of which takes one block. Slot
``k`` is the ``k``-th van der Corput point: it goes to the source in whose share of the
cumulated weights the point falls, so that every stretch of the mix holds the sources
in about their target shares. A source's slots are ranked and take its blocks in turn,
starting over when all are used; its last slot is cut so that it gives exactly its
target, rounded to whole words.

Nothing is ordered or numbered in one task but one row per source, per bucket of
documents or per stretch of slots: documents find their place through sums of hash
buckets, slots their rank through counts of stretches. Blocks meet slots in an equality
join in which no key has more than a few rows on one side, whatever the source's size.

Odd rows: null texts, and texts without words, have size 0 and are never taken; a null
source is a source of its own, the last; repeated rows are documents of their own; an
empty table gives an empty mix. Other columns of the documents are not read.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]++"
BLOCK_WORDS = 1024
BUCKET_ROWS = 1 << 13  # documents that one task puts in order, about
STRETCH_SLOTS = 1 << 16
CELL_BITS = 12
WEIGHTS = (3, 1, 2)
SHARE, MOST_REPEATS = 1.5, 2


def _sized(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``source`` and ``size`` in words of every document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (``source``, ``size``): its number, words and target in words.

    Sources are numbered by code point, null last, and take ``weights`` in turn. They
    share ``share`` times all words by weight. A target stops at ``most`` times its
    source's words; what is left over is shared among the others in the same way.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    numbered = found.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = numbered.withColumn("weight", F.element_at(cycle, (F.col("number") - 1) % len(weights) + 1)).withColumn(
        "most", (most * F.col("source_size")).cast("double"))
    # Sources reach their limits in the order of limit over weight. Words a weight of 1 gets,
    # once all sources before one are at their limits, rise up to the first that stays below its own.
    everyone = Window.partitionBy()
    before = everyone.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    left_words = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left_words / left_weight)
    target = F.least("most", F.col("weight") * F.max("level").over(everyone))
    return level.select("source", "number", "source_size", "n_docs", target.alias("target"))


def _slot_shares(targets: DataFrame, block: int) -> DataFrame:
    """``targets`` with whole words to give, blocks, and the slots needed, from ``begin`` to ``end`` of all sources' slots."""
    counted = targets.withColumn("words", F.round("target").cast("long")).withColumn(
        "blocks", F.ceil(F.col("source_size") / block))
    rounds = F.expr("try_divide(words - words % source_size, source_size)")
    rest = F.ceil(F.expr("words % nullif(source_size, 0)") / block)
    counted = counted.withColumn("slots", F.coalesce(rounds * F.col("blocks") + rest, F.lit(0)).cast("long"))
    end = F.sum("slots").over(Window.orderBy("number"))
    return counted.withColumn("end", end).withColumn("begin", F.col("end") - F.col("slots"))


def _schedule(shares: DataFrame, slots: int, block: int) -> DataFrame:
    """Slots with their source, and the words ``first`` to ``last`` of its stream that they take."""
    # As many points as the next power of two: together they are all places of an even grid, so
    # each source gets exactly as many slots as it needs. Points past the last source stay unused.
    bits = max(1, math.ceil(math.log2(slots)))
    coarse = max(bits - CELL_BITS, 0)
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = shares.sparkSession.range(1 << bits).toDF("slot").withColumn("point", point).withColumn(
        "cell", F.shiftright("point", coarse)).where(F.col("point") < slots)
    cells = shares.where("slots > 0").select(
        "number", "source_size", "words", "blocks", "begin", "end",
        F.explode(F.sequence(F.shiftright("begin", coarse), F.shiftright(F.col("end") - 1, coarse))).alias("cell"))
    taken = points.join(cells, "cell").where("begin <= point and point < end").withColumn(
        "stretch", F.expr(f"slot div {STRETCH_SLOTS}"))

    counts = taken.groupBy("number", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("number", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("number", "stretch").orderBy("slot")
    ranked = taken.withColumn("rank", F.row_number().over(within) - 1).join(counts, ["number", "stretch"]).withColumn(
        "rank", F.col("rank") + F.col("earlier"))
    placed = ranked.withColumn("block", F.expr("rank % blocks")).withColumn("first", F.col("block") * block)
    given = F.expr("rank div blocks") * F.col("source_size") + F.col("first")
    last = F.least(F.col("first") + block, "source_size", F.col("first") + F.col("words") - given)
    return placed.select("slot", "number", "block", "first", last.alias("last"))


def _streams(sizes: DataFrame, targets: DataFrame, n_docs: int) -> DataFrame:
    """Documents with words and ``start``, the words before them in the shuffled stream of their source."""
    bits = max(1, math.ceil(math.log2(n_docs / BUCKET_ROWS)))
    numbered = sizes.where("size > 0").join(
        targets.select(F.col("source").alias("name"), "number"), F.col("source").eqNullSafe(F.col("name")))
    hashed = numbered.select("row", "doc_id", "number", "size", F.xxhash64("doc_id").alias("order")).withColumn(
        "bucket", F.shiftright("order", 64 - bits))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = hashed.groupBy("number", "bucket").agg(F.sum("size").alias("words")).select(
        "number", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("number", "bucket").orderBy("order", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    return hashed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        buckets, ["number", "bucket"]).select("row", "doc_id", "number", "size",
                                              (F.col("before") + F.col("within")).alias("start"))


def _pieces(sizes: DataFrame, targets: DataFrame, block: int) -> DataFrame:
    """``slot``, ``row``, ``doc_id``, ``first_word`` and ``n_words`` of every piece of a document in the mix."""
    shares = cut_lineage(_slot_shares(targets, block))
    slots, n_docs = shares.agg(F.sum("slots"), F.sum("n_docs")).first()
    if not slots:
        return sizes.limit(0).selectExpr("0L as slot", "row", "doc_id", "0L as first_word", "0L as n_words")
    streams = _streams(sizes, targets, n_docs).withColumn("block", F.explode(F.sequence(
        F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))))
    first = F.greatest("start", "first")
    n_words = F.least(F.col("start") + F.col("size"), "last") - first
    return streams.join(_schedule(shares, slots, block), ["number", "block"]).select(
        "slot", "row", "doc_id", (first - F.col("start")).alias("first_word"), n_words.alias("n_words")).where("n_words > 0")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
        block: int = BLOCK_WORDS) -> DataFrame:
    """``slot``, ``doc_id``, ``first_word`` and ``text`` of every piece of the mix of ``docs``.

    Read by ``slot``, the pieces are the mix. ``text`` holds the piece's words, joined by spaces.
    """
    sizes = _sized(docs)
    pieces = _pieces(sizes, cut_lineage(source_targets(sizes, weights, share, most)), block)
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    # Each document's pieces are gathered, so that a text crosses the network once, however many slots it fills.
    taken = pieces.groupBy("doc_id").agg(F.collect_set(F.struct("slot", "first_word", "n_words")).alias("pieces"))
    texts = docs.select("doc_id", "text").where("text is not null").dropDuplicates(["doc_id"])
    return texts.join(taken, "doc_id").select("doc_id", words.alias("words"), F.explode("pieces").alias("piece")).select(
        "piece.slot", "doc_id", "piece.first_word",
        F.array_join(F.slice("words", F.col("piece.first_word").cast("int") + 1, F.col("piece.n_words").cast("int")), " ").alias("text"))


def words_taken(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
                block: int = BLOCK_WORDS) -> DataFrame:
    """Per document: its size, its source's size and target, and how many words the mix takes of it, repeats counted."""
    sizes = _sized(docs)
    targets = cut_lineage(source_targets(sizes, weights, share, most))
    taken = _pieces(sizes, targets, block).groupBy("row").agg(F.sum("n_words").alias("taken"))
    known = targets.select(F.col("source").alias("name"), "source_size", "target")
    return (sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all documents takes of each."""
    return words_taken(spark.read.parquet(f"{data_dir}/documents.parquet"))
