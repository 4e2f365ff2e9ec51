"""Graphs as two DataFrames: vertices (id, …) and edges (src, dst[, weight]).

Construction, degrees and one-pass metrics are joins and aggregations.
Iterative algorithms (breadth-first search, Brandes betweenness, power
iteration, local-moving modularity optimisation) run a driver loop that
only ever sees counters and convergence scalars; every round is a Spark job
over the whole graph, and lineage is cut with reliable checkpoints.
"""

from __future__ import annotations

import logging
import math
import time
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.session import cut_lineage, release

log = logging.getLogger(__name__)

# Rounds between reliable checkpoints in iterative jobs.
CHECKPOINT_EVERY = 4
# Shortest paths are counted between blocks of 2^9 targets and lists of 2^14 sources.
TARGET_BITS, SOURCE_BITS = 9, 14
# Edges whose vertices one task moves between communities, and how often it goes through them at most.
SHARE_EDGES, MOVE_PASSES = 1 << 16, 20
# Vertices that move in turn, with exact totals, in one of the last rounds.
TURN_VERTICES = 1 << 13


@dataclass
class Graph:
    """Vertices (column ``id``) and edges (``src``, ``dst``, optional ``weight``)."""

    vertices: DataFrame
    edges: DataFrame
    directed: bool = True


def canonical_pairs(edges: DataFrame, weight: str | None = None, keep_loops: bool = True) -> DataFrame:
    """Undirected edges once each, ``src <= dst``; weights of both directions summed."""
    e = edges if keep_loops else edges.where(F.col("src") != F.col("dst"))
    pair = e.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"),
                    *([F.col(weight).alias("weight")] if weight else []))
    if weight:
        return pair.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    return pair.distinct()


def degrees(vertices: DataFrame, edges: DataFrame, directed: bool = True, id_col: str = "id") -> DataFrame:
    """(id, in_degree, out_degree, degree); isolated vertices get 0.

    Directed: in + out over distinct edges. Undirected (edges stored once):
    degree counts incident edges, a loop counting 2.
    """
    if directed:
        outs = edges.groupBy(F.col("src").alias(id_col)).agg(F.count(F.lit(1)).alias("out_degree"))
        ins = edges.groupBy(F.col("dst").alias(id_col)).agg(F.count(F.lit(1)).alias("in_degree"))
        out = vertices.select(id_col).join(ins, id_col, "left").join(outs, id_col, "left")
        out = out.select(id_col, F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                         F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
        return out.withColumn("degree", F.col("in_degree") + F.col("out_degree"))
    ends = edges.select(F.explode(F.array("src", "dst")).alias(id_col))
    deg = ends.groupBy(id_col).agg(F.count(F.lit(1)).alias("degree"))
    return vertices.select(id_col).join(deg, id_col, "left").select(
        id_col, F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))


def degree_distribution(deg: DataFrame, col: str = "degree", by: list[str] | None = None) -> DataFrame:
    """Vertices per degree with log10 coordinates (NULL log for degree 0)."""
    by = by or []
    dist = deg.groupBy(*by, F.col(col).alias("degree")).agg(F.count(F.lit(1)).alias("n"))
    return dist.select(*by, F.col("degree").cast("bigint"), "n",
                       F.when(F.col("degree") > 0, F.log10(F.col("degree"))).alias("log_degree"),
                       F.log10(F.col("n")).alias("log_n"))


def symmetric(edges: DataFrame, keep_loops: bool = False) -> DataFrame:
    """Both directions of every undirected edge, distinct."""
    e = edges.select("src", "dst")
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    if not keep_loops:
        both = both.where(F.col("src") != F.col("dst"))
    return both.distinct()


def friendship_paradox(edges: DataFrame) -> DataFrame:
    """Share of vertices whose neighbours' mean degree exceeds their own.

    Loops are removed; a vertex counts when it has a neighbour.
    """
    adj = symmetric(edges)
    deg = adj.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("deg"))
    nb = adj.join(deg.select(F.col("v").alias("dst"), F.col("deg").alias("nb_deg")), "dst")
    mean_nb = nb.groupBy(F.col("src").alias("v")).agg(F.avg("nb_deg").alias("mean_nb"))
    flags = mean_nb.join(deg, "v").select((F.col("mean_nb") > F.col("deg")).alias("p"))
    agg = flags.agg(F.count(F.lit(1)).alias("n_vertices"), F.count_if("p").alias("n_paradox"))
    return agg.select(F.col("n_vertices").cast("bigint"), F.col("n_paradox").cast("bigint"),
                      F.try_divide(F.col("n_paradox"), F.col("n_vertices")).cast("double").alias("share"))


def modularity_of_partition(edges: DataFrame, labels: DataFrame, directed_formula: bool = True) -> DataFrame:
    """Unweighted modularity Σ_c L_c/L − (K_c/2L)² of a partition (id, group).

    K_c sums in + out degrees of the group's vertices; NULL when there are no
    edges. Returns one row (n_edges, modularity).
    """
    lab = labels.select(F.col("id"), F.col("group"))
    e = edges.select("src", "dst")
    tagged = (e.join(lab.select(F.col("id").alias("src"), F.col("group").alias("gs")), "src", "left")
               .join(lab.select(F.col("id").alias("dst"), F.col("group").alias("gd")), "dst", "left"))
    inner = tagged.where(F.col("gs") == F.col("gd")).groupBy(F.col("gs").alias("group")).agg(
        F.count(F.lit(1)).alias("lc"))
    ends = tagged.select(F.explode(F.array("gs", "gd")).alias("group"))
    kc = ends.groupBy("group").agg(F.count(F.lit(1)).alias("kc"))
    n_edges = e.count()
    per = kc.join(inner, "group", "left").select(
        (F.coalesce("lc", F.lit(0)) / F.lit(float(n_edges)) - F.pow(F.col("kc") / F.lit(2.0 * n_edges), 2)).alias("q"))
    if n_edges == 0:
        return per.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("n_edges"),
                                                F.lit(None).cast("double").alias("modularity"))
    q = per.agg(F.sum("q")).first()[0] or 0.0
    return per.sparkSession.range(1).select(F.lit(n_edges).cast("bigint").alias("n_edges"),
                                            F.lit(float(q)).alias("modularity"))


# Shortest paths ---------------------------------------------------------

def _covering_ends(edges: DataFrame, by: list[str]) -> DataFrame:
    """(by…, v): of every edge (v, w) the end with more edges, so that each edge has an end among them."""
    degree = edges.select(F.explode(F.array("v", "w")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    ends = (edges.join(degree, "v").withColumn("a", F.struct("n", "v")).drop("n")
            .join(degree.withColumnRenamed("v", "w"), "w").withColumn("b", F.struct("n", "w")))
    return ends.select(*by, F.when(F.col("a") > F.col("b"), F.col("v")).otherwise(F.col("w")).alias("v")).distinct()


def _hop_table(by: list[str], depth: int):
    """Turns the bits that reached a block of vertices into one table of hops, a row per source bit."""
    kind = np.min_scalar_type(depth + 1)

    def table(rows: pa.Table) -> pa.Table:
        targets, x = np.unique(rows["v"].to_numpy(), return_inverse=True)
        words, y = np.unique(rows["word"].to_numpy(), return_inverse=True)
        d = rows["d"].to_numpy()
        bits = rows["fresh"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
        hops = np.full((len(words), 64, len(targets)), np.iinfo(kind).max, kind)
        for at in range(0, len(bits), 1 << 14):
            row, bit = np.nonzero(np.unpackbits(bits[at:at + (1 << 14)], axis=1, bitorder="little"))
            row += at
            hops[y[row], bit, x[row]] = d[row]
        return pa.table({**{k: rows[k][:1] for k in by}, "targets": pa.array([targets.tobytes()], pa.binary()),
                         "words": pa.array([words.tobytes()], pa.binary()),
                         "hops": pa.array([hops.tobytes()], pa.binary())})

    return table


def _hop_counts(by: list[str], depth: int):
    """Counts, for a list of sources and a block of targets, the pairs at each number of hops.

    A source is one hop further from a target than the nearest of its neighbours.
    """
    kind = np.min_scalar_type(depth + 1)
    unreached = np.iinfo(kind).max

    def counts(row: dict) -> list[int]:
        targets, words = (np.frombuffer(row[k].as_py(), np.int64) for k in ("targets", "words"))
        hops = np.frombuffer(row["hops"].as_py(), kind).reshape(-1, len(targets))
        hops = np.vstack([hops, np.full((1, len(targets)), unreached, kind)])
        v = row["sources"].values.field("v").to_numpy()
        near = row["sources"].values.field("near")
        size = near.value_lengths().to_numpy()
        m = near.flatten().to_numpy()
        word = np.minimum(np.searchsorted(words, m >> 6), len(words) - 1)
        line = np.where(words[word] == m >> 6, word * 64 + (m & 63), len(hops) - 1)
        order = np.argsort(-size, kind="stable")
        start = (np.cumsum(size) - size)[order]
        size, v = size[order], v[order]
        own = np.minimum(np.searchsorted(targets, v), len(targets) - 1)
        found = np.zeros(depth + 2, np.int64)
        for at in range(0, len(v), 1 << 11):
            n, first = size[at:at + (1 << 11)], start[at:at + (1 << 11)]
            nearest = hops[line[first]]
            for k in range(1, n[0]):
                more = np.searchsorted(-n, -k)  # sources with more than k neighbours come first
                np.minimum(nearest[:more], hops[line[first[:more] + k]], out=nearest[:more])
            self_at = np.flatnonzero(targets[own[at:at + len(n)]] == v[at:at + len(n)])
            nearest[self_at, own[at + self_at]] = unreached
            for d in range(depth + 1):
                found[d + 1] += np.count_nonzero(nearest == d)
        return found.tolist()

    def run(batches):
        for batch in batches:
            found = [counts({k: batch[k][i] for k in ("targets", "words", "hops", "sources")}) for i in range(len(batch))]
            yield pa.RecordBatch.from_pydict({**{k: batch[k] for k in by}, "found": pa.array(found, pa.list_(pa.int64()))})

    return run


def bfs_path_stats(vertices: DataFrame, edges: DataFrame, by: list[str], directed: bool) -> DataFrame:
    """Hop counts of shortest paths over all reachable ordered pairs, per graph.

    Breadth-first search starts only from vertices that together touch every edge,
    all at once, with one bit per source: a row holds which of 64 sources have reached
    a vertex, and which did so at this level. Every other vertex has all its neighbours
    among those sources, so its hops to any target are one more than the least of
    theirs; blocks of targets meet lists of such vertices, and each meeting only
    returns counts. Loops are ignored; both ends of an edge are in ``vertices``.
    Returns (by…, n_pairs, mean_length, stddev_length).
    """
    # Numbers follow the rows of each task, so that vertices of one graph share their words and blocks.
    numbered = cut_lineage(vertices.select(*by, "id").distinct().sortWithinPartitions(*by)
                           .withColumn("v", F.monotonically_increasing_id()))
    e = edges.select(*by, "src", "dst").where(F.col("src") != F.col("dst"))
    if not directed:
        e = e.unionByName(e.select(*by, F.col("dst").alias("src"), F.col("src").alias("dst")))
    e = cut_lineage(e.distinct().join(numbered.withColumnRenamed("id", "src"), [*by, "src"])
                    .join(numbered.withColumnsRenamed({"id": "dst", "v": "w"}), [*by, "dst"]).select(*by, "v", "w"))
    cover = cut_lineage(_covering_ends(e, by).sortWithinPartitions(*by).withColumn("m", F.monotonically_increasing_id()))
    bit = F.expr("shiftleft(1L, cast(m % 64 as int))")
    state = cut_lineage(cover.select(*by, "v", F.expr("shiftright(m, 6)").alias("word"),
                                     bit.alias("seen"), bit.alias("fresh")))
    states = [state]
    levels = []
    while True:
        arriving = state.where(F.col("fresh") != 0).select("v", "word", "fresh").join(e, "v").select(
            *by, F.col("w").alias("v"), "word", F.lit(0).cast("bigint").alias("seen"), F.col("fresh").alias("got"))
        merged = (state.select(*by, "v", "word", "seen", F.lit(0).cast("bigint").alias("got")).unionByName(arriving)
                  .groupBy(*by, "v", "word").agg(F.bit_or("seen").alias("seen"), F.bit_or("got").alias("got")))
        state = cut_lineage(merged.select(
            *by, "v", "word", F.col("seen").bitwiseOR(F.col("got")).alias("seen"),
            F.col("got").bitwiseAND(F.bitwise_not("seen")).alias("fresh")))
        counts = [(tuple(r[k] for k in by), r["c"]) for r in state.where(F.col("fresh") != 0)
                  .groupBy(*by).agg(F.sum(F.bit_count("fresh")).alias("c")).collect()]
        if not counts:
            release(state)
            break
        levels.extend((key, len(states), c) for key, c in counts)
        states.append(state)
    depth = len(states) - 1
    types = ", ".join(f"{k} {numbered.schema[k].dataType.simpleString()}" for k in by)
    reached = reduce(DataFrame.unionByName, [s.where(F.col("fresh") != 0).select(
        *by, "v", "word", F.lit(d).alias("d"), "fresh") for d, s in enumerate(states)])
    blocks = cut_lineage(reached.groupBy(*by, F.shiftright("v", TARGET_BITS)).applyInArrow(
        _hop_table(by, depth), f"{types}, targets binary, words binary, hops binary"))
    for s in states:
        release(s)
    others = (e.join(cover.select("v"), "v", "left_anti").join(cover.select(F.col("v").alias("w"), "m"), "w")
              .groupBy(*by, "v").agg(F.collect_list("m").alias("near")))
    lists = cut_lineage(others.groupBy(*by, F.shiftright("v", SOURCE_BITS)).agg(
        F.collect_list(F.struct("v", "near")).alias("sources")).select(*by, "sources"))
    met = blocks.join(lists.hint("shuffle_replicate_nl"), by).mapInArrow(_hop_counts(by, depth), f"{types}, found array<bigint>")
    totals = met.select(*by, F.posexplode("found").alias("d", "c")).groupBy(*by, "d").agg(F.sum("c").alias("c"))
    levels.extend((tuple(r[k] for k in by), r["d"], r["c"]) for r in totals.where(F.col("c") > 0).collect())
    for written in (numbered, e, cover, blocks, lists):
        release(written)
    keys = vertices.select(*by).distinct()
    spark = vertices.sparkSession
    key_types = [keys.schema[k].dataType.simpleString() for k in by]
    schema = ", ".join([f"{k} {t}" for k, t in zip(by, key_types)] + ["d bigint", "c bigint"])
    per_level = spark.createDataFrame([(*key, d, c) for key, d, c in levels], schema)
    agg = per_level.groupBy(*by).agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("d")).alias("s1"),
        F.sum(F.col("c") * F.col("d") * F.col("d")).alias("s2"))
    mean = F.col("s1") / F.col("n")
    var = F.greatest(F.col("s2") / F.col("n") - mean * mean, F.lit(0.0))
    out = keys.join(agg, by, "left")
    return out.select(*by, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs"),
                      F.when(F.col("n") > 0, mean).alias("mean_length"),
                      F.when(F.col("n") > 0, F.sqrt(var)).alias("stddev_length"))


def betweenness(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Directed, unweighted betweenness of every vertex (Brandes, 2001).

    All sources at once, level by level: a forward pass counts shortest paths
    σ(s, v) by summing predecessors' counts; a backward pass accumulates
    dependencies δ(s, v) = Σ_w σ(s,v)/σ(s,w) (1 + δ(s,w)) over successors w one
    level further. Scores are normalised by (n-1)(n-2). Returns (id, betweenness).
    """
    e = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    vertices = cut_lineage(vertices.select("id"))
    n = vertices.count()
    lvl = vertices.select(F.col("id").alias("s"), F.col("id").alias("v"),
                          F.lit(0).alias("d"), F.lit(1.0).alias("sigma"))
    lvl = cut_lineage(lvl)
    reached = lvl.select("s", "v")
    levels = [lvl]
    d = 0
    while True:
        d += 1
        step = levels[-1].join(e.withColumnRenamed("src", "v"), "v").groupBy("s", F.col("dst").alias("v")).agg(
            F.sum("sigma").alias("sigma"))
        step = step.join(reached, ["s", "v"], "left_anti").withColumn("d", F.lit(d))
        step = cut_lineage(step.select("s", "v", "d", "sigma"))
        if step.count() == 0:
            break
        levels.append(step)
        reached = cut_lineage(reached.unionByName(step.select("s", "v")))
    delta = None
    deltas = []
    for k in range(len(levels) - 1, 0, -1):
        child = levels[k]
        if delta is not None:
            child = child.join(delta, ["s", "v"], "left")
        else:
            child = child.withColumn("delta", F.lit(0.0))
        child = child.select("s", F.col("v").alias("w"), F.col("sigma").alias("sw"),
                             F.coalesce("delta", F.lit(0.0)).alias("dw"))
        parents = levels[k - 1].select("s", "v", F.col("sigma").alias("sv"))
        contrib = (parents.join(e.withColumnRenamed("src", "v").withColumnRenamed("dst", "w"), "v")
                   .join(child, ["s", "w"]))
        delta = cut_lineage(contrib.groupBy("s", "v").agg(
            F.sum(F.col("sv") / F.col("sw") * (1 + F.col("dw"))).alias("delta")))
        if k > 1:
            deltas.append(delta)
    scale = 1.0 / ((n - 1) * (n - 2)) if n > 2 else 0.0
    if not deltas:
        return vertices.select("id", F.lit(0.0).alias("betweenness"))
    alld = deltas[0]
    for d_ in deltas[1:]:
        alld = alld.unionByName(d_)
    tot = alld.where(F.col("s") != F.col("v")).groupBy(F.col("v").alias("id")).agg(F.sum("delta").alias("b"))
    return vertices.select("id").join(tot, "id", "left").select(
        "id", (F.coalesce("b", F.lit(0.0)) * F.lit(scale)).alias("betweenness"))


def eigenvector(vertices: DataFrame, edges: DataFrame, max_iter: int = 1000, tol: float = 1e-6) -> DataFrame:
    """Eigenvector centrality over in-edges by power iteration on (A + I).

    x starts at 1/n; each round x' = x + Aᵀx, scaled to unit length, until
    the summed absolute change falls below n·tol. Fails after ``max_iter``.
    Returns (id, eigenvector).
    """
    e = cut_lineage(edges.select("src", "dst").distinct())
    n = vertices.count()
    x = cut_lineage(vertices.select("id", F.lit(1.0 / n).alias("x")))
    for it in range(1, max_iter + 1):
        pushed = e.join(x.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum("x").alias("ax"))
        raw = x.join(pushed, "id", "left").select("id", "x", (F.col("x") + F.coalesce("ax", F.lit(0.0))).alias("y"))
        raw = raw.cache()
        norm = raw.agg(F.sqrt(F.sum(F.col("y") * F.col("y")))).first()[0] or 1.0
        nxt = raw.select("id", F.col("x").alias("x_old"), (F.col("y") / F.lit(norm)).alias("x")).cache()
        change = nxt.agg(F.sum(F.abs(F.col("x") - F.col("x_old")))).first()[0]
        raw.unpersist()
        x = nxt.select("id", "x")
        if it % CHECKPOINT_EVERY == 0:
            x = cut_lineage(x)
            nxt.unpersist()
        if change < n * tol:
            return x.select("id", F.col("x").alias("eigenvector"))
    raise RuntimeError(f"eigenvector centrality did not converge in {max_iter} rounds")


# Modularity optimisation ------------------------------------------------

def _weighted_modularity(comm: DataFrame, edges: DataFrame, k: DataFrame, total_w: float) -> float:
    """Σ_c W_c/W − (S_c/2W)² for labels comm(id, c), in one job."""
    tagged = (edges.join(comm.select(F.col("id").alias("src"), F.col("c").alias("cs")), "src")
              .join(comm.select(F.col("id").alias("dst"), F.col("c").alias("cd")), "dst"))
    inner = tagged.where(F.col("cs") == F.col("cd")).agg(F.sum("weight").alias("v")).select(F.lit("w").alias("t"), "v")
    s = comm.join(k, "id").groupBy("c").agg(F.sum("k").alias("s"))
    sq = s.agg(F.sum(F.col("s") * F.col("s")).alias("v")).select(F.lit("s").alias("t"), "v")
    vals = {r["t"]: (r["v"] or 0.0) for r in inner.unionByName(sq).collect()}
    return vals.get("w", 0.0) / total_w - vals.get("s", 0.0) / (4.0 * total_w * total_w)


def _with_totals(comm: DataFrame, k: DataFrame) -> DataFrame:
    """(c, id, k, s): every vertex with its community, its degree and its community's summed degrees."""
    mine = comm.join(k, "id")
    return mine.join(mine.groupBy("c").agg(F.sum("k").alias("s")), "c")


def _best_gains(comm: DataFrame, adj: DataFrame, k: DataFrame, total_w: float) -> DataFrame:
    """(id, gain): the most modularity that each vertex adds by moving alone into a neighbour's community."""
    mine = _with_totals(comm, k)
    kin = adj.join(comm.select(F.col("id").alias("dst"), F.col("c").alias("cj")), "dst").groupBy(
        F.col("src").alias("id"), "cj").agg(F.sum("weight").alias("kin"))
    near = kin.join(mine, "id").join(mine.groupBy(F.col("c").alias("cj")).agg(F.first("s").alias("s_new")), "cj")
    inside = F.col("cj") == F.col("c")
    # A move gains (kin - own) / W - k (s_new - s_own + k) / 2W²; own and s_own are the same for all targets.
    worth = F.col("kin") / F.lit(total_w) - F.col("k") * F.col("s_new") / F.lit(2.0 * total_w * total_w)
    best = near.groupBy("id").agg(
        F.max(F.when(~inside, worth)).alias("best"), F.coalesce(F.max(F.when(inside, F.col("kin"))), F.lit(0.0)).alias("own"),
        F.first("k").alias("k"), F.first("s").alias("s"))
    stay = F.col("own") / F.lit(total_w) - F.col("k") * (F.col("s") - F.col("k")) / F.lit(2.0 * total_w * total_w)
    return best.where(F.col("best").isNotNull()).select("id", (F.col("best") - stay).alias("gain"))


def _settled(shares: int, total_w: float, eps: float, passes: int):
    """Moves the vertices of one share in turn, each to the neighbouring community where it gains most.

    Communities outside the share stand still. As all shares move at once and look alike,
    each move counts in a community's total once per share.
    """

    def settle(rows: pa.Table) -> pa.Table:
        r = {name: rows[name].to_numpy() for name in rows.column_names}
        order = np.lexsort((r["dst"], r["src"]))
        r = {name: values[order] for name, values in r.items()}
        ids, first = np.unique(r["src"], return_index=True)
        groups, code = np.unique(np.concatenate([r["c"], r["c_dst"]]), return_inverse=True)
        total = np.zeros(len(groups))
        total[code] = np.concatenate([r["s"], r["s_dst"]])
        at = np.minimum(np.searchsorted(ids, r["dst"]), len(ids) - 1)
        # Labels of the share's vertices, then those of the far end of every edge, which serve where it is outside.
        label = np.concatenate([code[first], code[len(order):]]).tolist()
        far = np.where(ids[at] == r["dst"], at, len(ids) + np.arange(len(order))).tolist()
        ends, weight, k, total = [*first.tolist(), len(order)], r["weight"].tolist(), r["k"][first].tolist(), total.tolist()
        turn = np.random.default_rng(0).permutation(len(ids)).tolist()
        for _ in range(passes):
            moved = False
            for v in turn:
                near: dict[int, float] = {}
                for j in range(ends[v], ends[v + 1]):
                    c = label[far[j]]
                    near[c] = near.get(c, 0.0) + weight[j]
                here, pull = label[v], k[v] / (2 * total_w)
                best, most = here, near.get(here, 0.0) - pull * (total[here] - k[v]) + eps * total_w
                for c, kin in near.items():
                    if c != here and kin - pull * total[c] > most:
                        best, most = c, kin - pull * total[c]
                if best != here:
                    total[here] -= k[v] * shares
                    total[best] += k[v] * shares
                    label[v], moved = best, True
            if not moved:
                break
        return pa.table({"id": ids, "to": groups[label[:len(ids)]]})

    return settle


def _move(comm: DataFrame, adj: DataFrame, k: DataFrame, total_w: float, eps: float, shares: int, turn: int,
          passes: int, only: DataFrame | None = None) -> DataFrame:
    """Communities after the vertices (``only`` these, if given) moved, dealt out to ``shares`` tasks."""
    placed = _with_totals(comm, k)
    movers = placed if only is None else placed.join(only, "id", "left_semi")
    rows = (adj.join(movers.withColumnRenamed("id", "src"), "src")
            .join(placed.select(F.col("id").alias("dst"), F.col("c").alias("c_dst"), F.col("s").alias("s_dst")), "dst"))
    share = F.pmod(F.xxhash64("src", F.lit(turn)), F.lit(shares))
    moved = rows.groupBy(share).applyInArrow(_settled(shares, total_w, eps, passes), "id bigint, to bigint")
    return cut_lineage(comm.join(moved, "id", "left").select("id", F.coalesce("to", "c").alias("c")))


def _both_ways(edges: DataFrame) -> DataFrame:
    e = edges.where(F.col("src") != F.col("dst"))
    return cut_lineage(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")))


def _merged_levels(edges: DataFrame, k: DataFrame, total_w: float, eps: float) -> DataFrame:
    """(id, c): first communities, by moving vertices and then whole communities as single vertices."""
    label = k.select("id", F.col("id").alias("c"))
    n, level = k.count(), 0
    while True:
        adj = _both_ways(edges)
        shares = max(1, math.ceil(adj.count() / SHARE_EDGES))
        comm = k.select("id", F.col("id").alias("c"))
        for turn in range(3 if level and shares > 1 else 1):
            comm = _move(comm, adj, k, total_w, eps, shares, turn, MOVE_PASSES)
        label = cut_lineage(label.join(comm.select(F.col("id").alias("c"), F.col("c").alias("to")), "c").select(
            "id", F.col("to").alias("c")))
        n_before, n, level = n, comm.select("c").distinct().count(), level + 1
        log.info("modularity level %d: %d of %d communities left, %d shares", level, n, n_before, shares)
        if n > 0.9 * n_before:
            return label
        ends = (edges.join(comm.select(F.col("id").alias("src"), F.col("c").alias("a")), "src")
                .join(comm.select(F.col("id").alias("dst"), F.col("c").alias("b")), "dst"))
        edges = cut_lineage(ends.groupBy(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).agg(
            F.sum("weight").alias("weight")))
        k = cut_lineage(k.join(comm, "id").groupBy(F.col("c").alias("id")).agg(F.sum("k").alias("k")))


def _split_disconnected(comm: DataFrame, adj: DataFrame) -> DataFrame:
    """Relabel each community's connected pieces by their smallest member."""
    inner = (adj.join(comm.select(F.col("id").alias("src"), F.col("c").alias("cs")), "src")
             .join(comm.select(F.col("id").alias("dst"), F.col("c").alias("cd")), "dst")
             .where(F.col("cs") == F.col("cd")).select("src", "dst"))
    inner = cut_lineage(inner)
    lab = cut_lineage(comm.select("id", F.col("id").alias("l")))
    while True:
        prop = inner.join(lab.select(F.col("id").alias("src"), F.col("l").alias("ls")), "src").groupBy(
            F.col("dst").alias("id")).agg(F.min("ls").alias("lm"))
        new = lab.join(prop, "id", "left").select("id", F.least("l", F.coalesce("lm", "l")).alias("l"))
        new = cut_lineage(new)
        changed = new.join(lab.withColumnRenamed("l", "old"), "id").where(F.col("l") != F.col("old")).count()
        lab = new
        if changed == 0:
            break
    return lab.select("id", F.col("l").alias("c"))


def communities(vertices: DataFrame, edges: DataFrame, eps: float = 1e-12, max_rounds: int = 10000) -> DataFrame:
    """Weighted, undirected modularity communities by local moving on several levels (Louvain).

    ``edges`` (src, dst, weight) hold each undirected edge once; a loop adds
    twice its weight to its vertex's degree. Vertices move in shares of a bounded
    number of edges, one task each, and communities then merge as single vertices.
    At last the vertices that would still gain by a move are searched over the whole
    graph, and a bounded number of those that gain most move in turn within one task,
    with exact totals: modularity rises with every move, so this ends. Communities that fall
    apart are split into connected pieces and moving resumes, so the result is a
    connected local optimum. Returns (id, community, modularity) with each
    community named by its smallest member.
    """
    ids = vertices.select("id").distinct()
    total_w = edges.agg(F.sum(F.col("weight").cast("double"))).first()[0] or 0.0
    if total_w == 0:
        return ids.select("id", F.col("id").alias("community"), F.lit(0.0).alias("modularity"))
    names = cut_lineage(ids.where(F.col("id").isNotNull()).select(
        F.col("id").alias("name"), F.monotonically_increasing_id().alias("id")))
    e = cut_lineage(edges.select("src", "dst", F.col("weight").cast("double"))
                    .join(names.select(F.col("name").alias("src"), F.col("id").alias("a")), "src")
                    .join(names.select(F.col("name").alias("dst"), F.col("id").alias("b")), "dst")
                    .select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight"))
    adj = _both_ways(e)
    ends = e.select(F.explode(F.array("src", "dst")).alias("id"), "weight")
    k = cut_lineage(names.select("id").join(ends.groupBy("id").agg(F.sum("weight").alias("k")), "id", "left").select(
        "id", F.coalesce("k", F.lit(0.0)).alias("k")))
    comm = _merged_levels(e, k, total_w, eps)
    shares = math.ceil(adj.count() / SHARE_EDGES)
    for turn in range(2 if shares > 1 else 0):
        comm = _move(comm, adj, k, total_w, eps, shares, turn, 1)
    rounds = 0
    while True:
        while True:
            rounds += 1
            if rounds > max_rounds:
                raise RuntimeError(f"communities did not settle in {max_rounds} rounds")
            t_round = time.time()
            gains = cut_lineage(_best_gains(comm, adj, k, total_w))
            n_left = gains.where(F.col("gain") > eps).count()
            if n_left == 0:
                break
            # Vertices close to a move go along, as they are the next to gain. Half the threshold, so that
            # rounding never keeps a vertex that was found to gain.
            nearest = gains.orderBy(F.desc("gain"), "id").limit(TURN_VERTICES).select("id")
            comm = _move(comm, adj, k, total_w, eps / 2, 1, rounds, MOVE_PASSES, nearest)
            log.info("modularity round %d: %d vertices would gain, %.1fs", rounds, n_left, time.time() - t_round)
        split = _split_disconnected(comm, adj)
        n_before = comm.select("c").distinct().count()
        n_after = split.select("c").distinct().count()
        comm = split
        if n_after == n_before:
            break
    q = _weighted_modularity(comm, e, k, total_w)
    named = comm.join(names, "id")
    label = named.groupBy("c").agg(F.min("name").alias("community"))
    return named.join(label, "c").select(F.col("name").alias("id"), "community", F.lit(float(q)).alias("modularity"))
