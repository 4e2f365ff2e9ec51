"""Legislators' posts: retweet graph, centralities, communities and sentiment.

Members of the 115th term are the vertices, keyed by their posting handle.
A retweet mark ('RT', then one or more '@handle' units) names the handle of
its last unit; marks naming another member become weighted edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.text import retweeted_handles
from hedonic.operators import graph, stats, terms
from hedonic.operators.common import ranked_top_per_group
from hedonic.operators.sentiment import score_matched_types
from hedonic.session import cut_lineage, stage_path
from hedonic.sources import sinks
from hedonic.sources.files import read_author_lines, read_roster
from hedonic.sources.tables import read_table

TERM = 115
TAIL_K = 2.0


def member_vertices(spark: SparkSession, data_dir: str, term: int = TERM) -> DataFrame:
    """(id = handle, party) of one term's members with a handle."""
    members = read_table(spark, data_dir, "members").where((F.col("term") == term) & F.col("handle").isNotNull())
    return members.groupBy(F.col("handle").alias("id")).agg(F.min("party").alias("party"))


def member_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose author is a member handle, with the author's party."""
    v = member_vertices(spark, data_dir)
    posts = read_table(spark, data_dir, "posts")
    return posts.join(v.select(F.col("id").alias("author"), "party"), "author")


def retweet_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, weight) over all marks between members, loops included."""
    v = member_vertices(spark, data_dir)
    lines = read_table(spark, data_dir, "posts").join(v.select(F.col("id").alias("author")), "author", "left_semi")
    marks = lines.select(F.col("author").alias("src"), F.explode(retweeted_handles(F.col("text"))).alias("dst"))
    marks = marks.join(v.select(F.col("id").alias("dst")), "dst", "left_semi")
    return marks.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return retweet_marks(spark, data_dir).where(F.col("src") != F.col("dst"))


def retweet_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed, weighted retweet graph among members; writes its vertex and edge tables."""
    base = stage_path(spark, "retweet_graph", "graph")
    sinks.write_parquet(member_vertices(spark, data_dir), f"{base}/vertices")
    sinks.write_parquet(retweet_edges(spark, data_dir), f"{base}/edges")
    return spark.read.parquet(f"{base}/edges").select("src", "dst", F.col("weight").cast("bigint"))


def retweet_undirected_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction dropped, weights of both directions summed, loops kept."""
    return graph.canonical_pairs(retweet_marks(spark, data_dir), weight="weight").select(
        "src", "dst", F.col("weight").cast("bigint"))


def _leaders(scores: DataFrame, metric: str, v: DataFrame, digits: int | None = None) -> DataFrame:
    ranked = scores.join(v, "id").withColumn("_m", F.round(metric, digits) if digits is not None else F.col(metric))
    top = ranked_top_per_group(ranked, ["party"], [F.col("_m").desc(), F.col("id").asc()], 3)
    return top.withColumnRenamed("id", "handle").drop("_m")


def retweet_degree_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three members per party with the highest degree (distinct edges)."""
    v = member_vertices(spark, data_dir)
    deg = graph.degrees(v.select("id"), retweet_edges(spark, data_dir))
    return _leaders(deg, "degree", v).select("party", "rank", "handle", "degree", "in_degree", "out_degree")


def retweet_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    v = member_vertices(spark, data_dir)
    return graph.betweenness(v.select("id"), retweet_edges(spark, data_dir))


def retweet_betweenness_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three members per party with the highest betweenness (all sources)."""
    v = member_vertices(spark, data_dir)
    return _leaders(retweet_betweenness(spark, data_dir), "betweenness", v, 9).select(
        "party", "rank", "handle", "betweenness")


def retweet_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    v = member_vertices(spark, data_dir)
    return graph.eigenvector(v.select("id"), retweet_edges(spark, data_dir))


def retweet_eigenvector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three members per party with the highest eigenvector centrality."""
    v = member_vertices(spark, data_dir)
    return _leaders(retweet_eigenvector(spark, data_dir), "eigenvector", v, 6).select(
        "party", "rank", "handle", "eigenvector")


def retweet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity communities of the undirected, weighted retweet graph."""
    v = member_vertices(spark, data_dir)
    und = graph.canonical_pairs(retweet_marks(spark, data_dir), weight="weight")
    comm = graph.communities(v.select("id"), und)
    return comm.select(F.col("id").alias("handle"), "community", "modularity")


def party_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the party split of the retweet graph (unweighted)."""
    v = member_vertices(spark, data_dir)
    return graph.modularity_of_partition(retweet_edges(spark, data_dir), v.select("id", F.col("party").alias("group")))


def party_community_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per (party, community), every combination included."""
    v = member_vertices(spark, data_dir)
    comm = cut_lineage(retweet_communities(spark, data_dir))
    tagged = comm.join(v.select(F.col("id").alias("handle"), "party"), "handle")
    counts = tagged.groupBy("party", "community").agg(F.count(F.lit(1)).alias("n"))
    # A roster names few parties; there may be as many communities as members.
    parties = F.array(*[F.lit(row["party"]) for row in v.select("party").distinct().collect()]).cast("array<string>")
    grid = comm.select("community").distinct().select("community", F.explode(parties).alias("party"))
    return grid.join(counts, ["party", "community"], "left").select(
        "party", "community", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def party_out_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing edges and outgoing weight per party."""
    v = member_vertices(spark, data_dir)
    e = retweet_edges(spark, data_dir).join(v.select(F.col("id").alias("src"), "party"), "src")
    out = e.groupBy("party").agg(F.count(F.lit(1)).alias("out_edges"), F.sum("weight").alias("out_weight"))
    members = v.groupBy("party").agg(F.count(F.lit(1)).alias("n_members"))
    return members.join(out, "party", "left").select(
        "party", "n_members", F.coalesce("out_edges", F.lit(0)).cast("bigint").alias("out_edges"),
        F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"))


def cross_party_retweeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three members per party with the most out-edges to another party."""
    v = member_vertices(spark, data_dir)
    e = (retweet_edges(spark, data_dir)
         .join(v.select(F.col("id").alias("src"), F.col("party").alias("ps")), "src")
         .join(v.select(F.col("id").alias("dst"), F.col("party").alias("pd")), "dst")
         .where(F.col("ps") != F.col("pd")))
    cross = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("cross_edges"),
                                                    F.sum("weight").alias("cross_weight"))
    allv = v.join(cross, "id", "left").select(
        "id", "party", F.coalesce("cross_edges", F.lit(0)).cast("bigint").alias("cross_edges"),
        F.coalesce("cross_weight", F.lit(0)).cast("bigint").alias("cross_weight"))
    top = ranked_top_per_group(allv, ["party"], [F.col("cross_edges").desc(), F.col("cross_weight").desc(),
                                                 F.col("id").asc()], 3)
    return top.select("party", "rank", F.col("id").alias("handle"), "cross_edges", "cross_weight")


def retweet_graph_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex sizes by degree, betweenness and eigenvector, colour by party; writes edge widths."""
    v = member_vertices(spark, data_dir)
    e = retweet_edges(spark, data_dir)
    deg = graph.degrees(v.select("id"), e).select("id", "degree")
    btw = graph.betweenness(v.select("id"), e)
    eig = graph.eigenvector(v.select("id"), e)
    widths = graph.canonical_pairs(retweet_marks(spark, data_dir), weight="weight")
    sinks.write_parquet(widths, stage_path(spark, "retweet_graph_style", "edge_widths"))
    out = v.join(deg, "id").join(btw, "id").join(eig, "id")
    return out.select(
        F.col("id").alias("handle"), "party", (F.col("degree") * 5).cast("double").alias("size_degree"),
        (F.col("betweenness") * 2000).alias("size_betweenness"), (F.col("eigenvector") * 300).alias("size_eigenvector"),
        F.when(F.col("party") == "Republican", "red").otherwise("blue").alias("colour"))


# Sentiment of posts ---------------------------------------------------

def post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = member_posts(spark, data_dir).select("party", "text").distinct()
    return score_matched_types(posts, ["party", "text"], "text", read_table(spark, data_dir, "lexicon"))


def post_sentiment_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean happiness of the distinct lexicon words of every distinct post, per party."""
    return post_scores(spark, data_dir).select("party", "text", "matched_mean", "matched_sd")


def _tails(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = post_scores(spark, data_dir).where(F.col("matched_mean") > 0)
    row = scored.agg(F.avg("matched_mean").alias("m"), F.stddev_pop("matched_mean").alias("s")).first()
    m, s = row["m"], row["s"]
    if m is None:
        return scored.select("party", "text", "matched_mean", F.lit(None).cast("string").alias("tail"),
                             F.lit(None).cast("double").alias("m"), F.lit(None).cast("double").alias("s")).limit(0)
    lo, hi = m - TAIL_K * s, m + TAIL_K * s
    tail = F.when(F.col("matched_mean") < lo, "negative").when(F.col("matched_mean") > hi, "positive")
    return scored.select("party", "text", "matched_mean", tail.alias("tail"), F.lit(m).alias("m"),
                         F.lit(s).alias("s")).where(F.col("tail").isNotNull())


def post_sentiment_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts more than two pooled deviations from the mean happiness."""
    return _tails(spark, data_dir)


def tail_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word counts of the happy and sad tail posts per party."""
    tails = _tails(spark, data_dir)
    toks = terms.clean_post_tokens(tails, "text", read_table(spark, data_dir, "stopwords"), ["party", "tail", "text"])
    return terms.term_counts(toks, ["party", "tail"]).select("party", "tail", "word", F.col("count").alias("n"))


def _party_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = member_posts(spark, data_dir).select("party", "text").distinct()
    return terms.clean_post_tokens(posts, "text", read_table(spark, data_dir, "stopwords"), ["party", "text"])


def party_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 140 most frequent cleaned words per party, weighted by the largest."""
    counts = terms.term_counts(_party_tokens(spark, data_dir), ["party"]).withColumnRenamed("count", "n")
    return terms.cloud_weights(counts, ["party"], "n", 140).select("party", "rank", "word", "n", "weight")


def party_group_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with one document per party."""
    counts = terms.term_counts(_party_tokens(spark, data_dir), ["party"])
    return terms.group_tfidf(counts, "party").select("party", "word", "count", "tf", "idf", "tfidf")


def party_corpus_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned text per party from every member's posts, written per party."""
    posts = member_posts(spark, data_dir)
    toks = terms.clean_post_tokens(posts, "text", read_table(spark, data_dir, "stopwords"), ["party", "author", "line"])
    per = toks.groupBy("party").agg(
        F.sort_array(F.collect_list(F.struct("author", "line", F.array_join("tokens", " ").alias("t"),
                                             F.size("tokens").alias("n")))).alias("_p"))
    out = per.select("party",
                     F.aggregate("_p", F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"]).alias("n_tokens"),
                     F.array_join(F.filter(F.transform("_p", lambda x: x["t"]), lambda t: t != ""), " ").alias("text"))
    out = cut_lineage(out)
    sinks.write_corpus(out, "party", "text", stage_path(spark, "party_corpus_export", "corpus"))
    return out


def post_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of post happiness per party over the lexicon's own score edges."""
    scored = post_scores(spark, data_dir).where(F.col("matched_mean") > 0)
    lex = read_table(spark, data_dir, "lexicon")
    return stats.histogram_edges(scored, "matched_mean", lex, "happiness_average", by=["party"])


def posts_with_party(spark: SparkSession, posts_dir: str, roster_path: str) -> DataFrame:
    """Lines of the authors' post files with the party that a CSV roster gives their handle.

    Lines count from 1. An author listed under two parties gives a line for each; one
    who is not listed gives none.
    """
    roster = read_roster(spark, roster_path).select(F.col("handle").alias("author"), "party").distinct()
    lines = read_author_lines(spark, posts_dir)
    return lines.join(roster, "author").select("author", (F.col("line") + 1).alias("line_no"), "party", "text")
