"""Distributions and rescaling: summaries, histograms, densities, ramps.

Group statistics are computed as one aggregate per group (partial on the map
side) and joined back on the group key; when there is no group, the few
scalars are brought to the driver and used as literals. No job sends a whole
group of values through one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MAX_HIST_BINS = 50
RAMP_EPS = 1e-9


def attach_group_stats(df: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Put each group's statistics on its rows.

    With group keys this is an equi-join to the (size-checked) statistics;
    without, the single statistics row is read on the driver and its values
    become literal columns.
    """
    if by:
        return df.join(stats, by, "inner")
    row = stats.first()
    cols = [F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in stats.schema.fields]
    return df.select("*", *cols)


def summary(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Count, min, max, mean, exact median and population deviation."""
    aggs = [
        F.count(col).alias("n"), F.min(col).alias("min"), F.max(col).alias("max"),
        F.avg(col).alias("mean"), F.median(col).alias("median"), F.stddev_pop(col).alias("stddev_pop"),
    ]
    return df.groupBy(*(by or [])).agg(*aggs)


def rescale(df: DataFrame, col: str, out: str, by: list[str] | None = None, hi: float = 5.0) -> DataFrame:
    """``hi * (x - min) / (max - min)`` with the bounds of the whole table or
    of each group; NULL where the bounds are equal."""
    by = by or []
    bounds = df.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    joined = attach_group_stats(df, bounds, by)
    scaled = F.when(F.col("_hi") > F.col("_lo"),
                    F.lit(hi) * (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return joined.withColumn(out, scaled).drop("_lo", "_hi")


def _fd_bins(n: Column, lo: Column, hi: Column, q25: Column, q75: Column) -> Column:
    """Freedman-Diaconis bin count, capped at 50, at least 1."""
    w = F.lit(2.0) * (q75 - q25) * F.pow(n.cast("double"), F.lit(-1.0 / 3.0))
    raw = F.when(w == 0, F.floor(F.sqrt(n.cast("double")))).otherwise(F.ceil((hi - lo) / w))
    capped = F.greatest(F.least(raw, F.lit(MAX_HIST_BINS)), F.lit(1))
    return F.when((n < 2) | (hi == lo), F.lit(1)).otherwise(capped).cast("int")


def histogram_equal_width(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Equal-width histogram with Freedman-Diaconis bins, empty bins included.

    Bin k covers [min + k d, min + (k+1) d) and the last bin also holds max;
    the index computed by division is corrected against those edges.
    Returns (by…, bin, lo, hi, n).
    """
    by = by or []
    vals = df.select(*by, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
        F.percentile("_v", 0.25).alias("_q25"), F.percentile("_v", 0.75).alias("_q75"),
    )
    stats = stats.withColumn("_b", _fd_bins(F.col("_n"), F.col("_lo"), F.col("_hi"), F.col("_q25"), F.col("_q75")))
    stats = stats.withColumn("_d", (F.col("_hi") - F.col("_lo")) / F.col("_b"))
    stats = stats.select(*by, "_lo", "_hi", "_b", "_d").cache()
    joined = attach_group_stats(vals, stats, by)

    def edge(k: Column) -> Column:
        return F.col("_lo") + k * F.col("_d")

    raw = F.when(F.col("_d") > 0, F.floor((F.col("_v") - F.col("_lo")) / F.col("_d"))).otherwise(F.lit(0))
    k0 = F.least(F.greatest(raw, F.lit(0)), F.col("_b") - 1)
    k1 = F.when(F.col("_v") < edge(k0), k0 - 1).otherwise(k0)
    k2 = F.when((k1 < F.col("_b") - 1) & (F.col("_v") >= edge(k1 + 1)), k1 + 1).otherwise(k1)
    binned = joined.select(*by, F.least(F.greatest(k2, F.lit(0)), F.col("_b") - 1).cast("int").alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    bins = stats.select(*by, "_lo", "_hi", "_b", "_d", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("bin"))
    lo = F.col("_lo") + F.col("bin") * F.col("_d")
    hi = F.when(F.col("bin") == F.col("_b") - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_d"))
    return bins.join(counts, [*by, "bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def histogram_edges(df: DataFrame, col: str, edges: DataFrame, edge_col: str, by: list[str] | None = None,
                    max_edges: int = 1_000_000) -> DataFrame:
    """Histogram over given edges: bin k is [e_k, e_k+1), the last one closed.

    The sorted distinct edges (a bounded table such as a lexicon's scores,
    checked against ``max_edges``) are read on the driver and handed to
    ``Bucketizer``, which finds each value's bin by binary search on the
    executors. Values outside [e_0, e_m] are dropped; every bin is returned
    for every group, empty ones with n = 0. Returns (by…, bin, lo, hi, n).
    """
    from pyspark.ml.feature import Bucketizer

    by = by or []
    distinct = edges.select(F.col(edge_col).cast("double").alias("e")).where(F.col("e").isNotNull()).distinct()
    if distinct.count() > max_edges:
        raise ValueError(f"more than {max_edges} histogram edges")
    cuts = sorted(r["e"] for r in distinct.collect())
    vals = df.select(*by, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if len(cuts) < 2:
        return vals.select(*by, F.lit(0).alias("bin"), F.lit(None).cast("double").alias("lo"),
                           F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("n")).limit(0)
    inside = vals.where((F.col("_v") >= cuts[0]) & (F.col("_v") <= cuts[-1]))
    if len(cuts) >= 3:
        bucketed = Bucketizer(splits=cuts, inputCol="_v", outputCol="_b", handleInvalid="skip").transform(inside)
        binned = bucketed.select(*by, F.col("_b").cast("int").alias("bin"))
    else:
        binned = inside.select(*by, F.lit(0).alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    spans = F.lit([[float(lo), float(hi)] for lo, hi in zip(cuts[:-1], cuts[1:])])
    groups = vals.select(*by).distinct() if by else vals.sparkSession.range(1).select()
    grid = groups.select(*by, F.posexplode(spans).alias("bin", "span"))
    grid = grid.select(*by, F.col("bin").cast("int").alias("bin"),
                       F.col("span")[0].alias("lo"), F.col("span")[1].alias("hi"))
    return grid.join(counts, [*by, "bin"], "left").select(
        *by, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def density_by_group(df: DataFrame, col: str, by: list[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced x values.

    Bandwidth h = s n^(-1/5) (Scott, s the sample deviation); x runs from
    min - 3h to max + 3h. Each value meets the fixed grid of its group, so the
    work is n × points, spread over all tasks, with a partial sum per
    (group, point). Groups with n < 2 or s = 0 give no rows.
    """
    vals = df.select(*by, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"),
                                  F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    start = F.col("_lo") - 3 * F.col("_h")
    step = (F.col("_hi") + 3 * F.col("_h") - start) / F.lit(points - 1)
    grid = stats.select(*by, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        start.alias("_x0"), step.alias("_dx"))
    grid = grid.select(*by, "_n", "_h", F.col("point").cast("int").alias("point"),
                       (F.col("_x0") + F.col("point") * F.col("_dx")).alias("x"))
    pairs = vals.join(grid, by, "inner")
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kern = F.exp(-(z * z) / 2) / F.lit(math.sqrt(2 * math.pi))
    dens = pairs.groupBy(*by, "point", "x", "_n", "_h").agg(F.sum(kern).alias("_k"))
    return dens.select(*by, "point", "x", (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"))


def color_ramp(df: DataFrame, col: str) -> DataFrame:
    """Red-to-green colour by value: (255, x, 0) up to the median, then
    (255 - x, 255, 0); a zero denominator gives (255, 255, 0)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.median(col).alias("med")).first()
    lo, hi, med = row["lo"], row["hi"], row["med"]
    v = F.col(col).cast("double")
    if lo is None:
        return df.select("*", F.lit(None).cast("int").alias("red"), F.lit(None).cast("int").alias("green"),
                         F.lit(0).alias("blue"))
    # EPS keeps a value that equals the median up to float rounding (sums taken
    # in another order) on the same side of each floor.
    lower = F.lit(255) if med == lo else F.floor(
        F.lit(255.0) * (v - F.lit(float(lo))) / F.lit(float(med - lo)) + RAMP_EPS)
    upper = F.lit(0) if hi == med else F.floor(
        F.lit(255.0) * (v - F.lit(float(med))) / F.lit(float(hi - med)) + RAMP_EPS)
    red = F.when(v <= F.lit(float(med)), F.lit(255)).otherwise(F.lit(255) - upper)
    green = F.when(v <= F.lit(float(med)), lower).otherwise(F.lit(255))
    return df.select("*", red.cast("int").alias("red"), green.cast("int").alias("green"), F.lit(0).alias("blue"))


def percentile_class(df: DataFrame, col: str, n: int = 100, out: str = "class") -> DataFrame:
    """Number of the n-1 percentile cut points strictly below each value.

    The cut points (linear interpolation at (k/n)(count - 1)) are one small
    array read on the driver; a null value gives -1.
    """
    probs = [k / n for k in range(1, n)]
    cuts = df.agg(F.percentile(F.col(col).cast("double"), F.array(*[F.lit(p) for p in probs]))).first()[0]
    if cuts is None:
        return df.withColumn(out, F.lit(-1))
    arr = F.lit([float(c) for c in cuts])
    v = F.col(col).cast("double")
    cls = F.when(v.isNull(), F.lit(-1)).otherwise(F.size(F.filter(arr, lambda c: c < v)))
    return df.withColumn(out, cls.cast("int"))
