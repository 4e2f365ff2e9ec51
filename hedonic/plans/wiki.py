"""Encyclopedia pages of legislators and the roster of their terms.

Each wiki_pages row is the encyclopedia API's JSON reply for one member page.
Replies are decoded with a fixed schema (the page map keyed by page id), and
links between members' pages form one directed graph per term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.text import wiki_link_candidates, wiki_links
from hedonic.operators import graph
from hedonic.operators.common import ranked_top
from hedonic.session import stage_path
from hedonic.sources import sinks
from hedonic.sources.tables import read_table

REVISION = T.StructType([
    T.StructField("timestamp", T.StringType()), T.StructField("contentformat", T.StringType()),
    T.StructField("contentmodel", T.StringType()), T.StructField("*", T.StringType()),
])
PAGE = T.StructType([
    T.StructField("pageid", T.LongType()), T.StructField("ns", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("revisions", T.ArrayType(REVISION)),
])
REPLY = T.StructType([
    T.StructField("query", T.StructType([T.StructField("pages", T.MapType(T.StringType(), PAGE))])),
])


def decoded_replies(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(decoded rows with the reply struct, rows whose reply is not a JSON object)."""
    pages = read_table(spark, data_dir, "wiki_pages")
    parsed = pages.select("term", "page", "raw", F.from_json("raw", REPLY, {"mode": "PERMISSIVE"}).alias("r"))
    # As the only element of a list, so that nothing can follow the object unnoticed.
    listed = F.try_parse_json(F.concat(F.lit("["), "raw", F.lit("]")))
    alone = listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    ok = F.col("r").isNotNull() & alone & F.col("raw").rlike(r"^\s*\{")
    good = parsed.where(ok)
    bad = parsed.where(~ok | F.col("r").isNull()).select("term", "page", "raw")
    return good, bad


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = decoded_replies(spark, data_dir)
    entries = good.select("term", "page", F.explode("r.query.pages").alias("_k", "p"))
    revs = entries.select("term", "page", F.col("p.pageid").alias("page_id"), F.col("p.title").alias("title"),
                          F.explode("p.revisions").alias("rv"))
    return revs.select("term", "page", "page_id", "title",
                       F.to_timestamp(F.col("rv.timestamp"), "yyyy-MM-dd'T'HH:mm:ssX").alias("rev_timestamp"),
                       F.col("rv").getField("*").alias("wikitext"))


def wiki_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page revision of every decodable reply; others go to a rejected table."""
    _, bad = decoded_replies(spark, data_dir)
    sinks.write_parquet(bad, stage_path(spark, "wiki_revisions", "rejected"))
    return revisions(spark, data_dir)


def term_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, id = wiki_page, party, state) of every member row."""
    members = read_table(spark, data_dir, "members")
    return members.groupBy("term", F.col("wiki_page").alias("id")).agg(F.min("party").alias("party"),
                                                                      F.min("state").alias("state"))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, src, dst): member pages linking to another member page of the same term."""
    v = term_vertices(spark, data_dir).select("term", "id")
    revs = revisions(spark, data_dir).join(v.withColumnRenamed("id", "page"), ["term", "page"], "left_semi")
    links = revs.select("term", F.col("page").alias("src"), F.explode(wiki_links(F.col("wikitext"))).alias("link"))
    cands = links.select("term", "src", F.explode(wiki_link_candidates(F.col("link"))).alias("dst"))
    return cands.join(v.withColumnRenamed("id", "dst"), ["term", "dst"], "left_semi").select("term", "src", "dst").distinct()


def wiki_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed member link graph per term; writes the vertex table with party and state."""
    sinks.write_parquet(term_vertices(spark, data_dir), stage_path(spark, "wiki_link_graph", "vertices"))
    return link_edges(spark, data_dir)


def _term_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    v = term_vertices(spark, data_dir).select("term", "id")
    e = link_edges(spark, data_dir)
    outs = e.groupBy("term", F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    ins = e.groupBy("term", F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    d = v.join(ins, ["term", "id"], "left").join(outs, ["term", "id"], "left")
    return d.select("term", "id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")).withColumn(
        "degree", F.col("in_degree") + F.col("out_degree"))


def wiki_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: vertices, edges, least and greatest degree and the best-connected member."""
    d = _term_degrees(spark, data_dir)
    e = link_edges(spark, data_dir).groupBy("term").agg(F.count(F.lit(1)).alias("n_edges"))
    s = d.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_vertices"), F.min("degree").alias("min_degree"), F.max("degree").alias("max_degree"),
        F.min_by("id", F.struct(-F.col("degree"), F.col("id"))).alias("best_connected"))
    return s.join(e, "term", "left").select("term", "n_vertices", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias(
        "n_edges"), "min_degree", "max_degree", "best_connected")


def wiki_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree distributions per term with log-log coordinates."""
    d = _term_degrees(spark, data_dir)
    long = d.select("term", F.expr("stack(2, 'in', in_degree, 'out', out_degree) as (direction, degree)"))
    return graph.degree_distribution(long, "degree", by=["term", "direction"]).select(
        "term", "direction", "degree", "n", "log_degree", "log_n")


def wiki_avg_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of directed link hops between members, per term."""
    v = term_vertices(spark, data_dir).select("term", "id")
    stats = graph.bfs_path_stats(v, link_edges(spark, data_dir), ["term"], directed=True)
    return stats.select("term", "n_pairs", "mean_length", "stddev_length")


# Roster ---------------------------------------------------------------

def roster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per (term, party) and each term's total (party NULL)."""
    members = read_table(spark, data_dir, "members")
    members.createOrReplaceTempView("_roster_members")
    return spark.sql("""
        SELECT term, party, count(*) AS n FROM _roster_members
        GROUP BY GROUPING SETS ((term, party), (term))
    """)


def roster_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members (by wiki_page) have one, two or three roster rows."""
    members = read_table(spark, data_dir, "members")
    per = members.groupBy("wiki_page").agg(F.count(F.lit(1)).alias("n_terms"))
    return per.groupBy("n_terms").agg(F.count(F.lit(1)).alias("n_members"))


def roster_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-terms per state, most represented first."""
    members = read_table(spark, data_dir, "members")
    counts = members.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    n_states = counts.count()
    top = ranked_top(counts, [F.col("n").desc(), F.col("state").asc()], max(n_states, 1))
    return top.select("rank", "state", "n")
