"""Small cases with known answers; all rows are made up for the tests."""

from __future__ import annotations

import math
import re
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from hedonic.functions.projections import R, azimuthal_family
from hedonic.functions.wkt import parse_one
from hedonic.plans import features, geo, reviewers, reviews, wiki
from hedonic.plans.posts import party_community_confusion, retweet_graph
from hedonic.sources import sinks
from hedonic.sources.tables import SCHEMAS, table_path
from hedonic.streaming.jobs import post_stream_retweet_edges, run_post_stream, run_review_stream
from hedonic.streaming.upsert import latest_version


def folder_with(spark, **tables):
    """A new data folder that holds the given tables."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        names = SCHEMAS[name].fieldNames()
        full = [tuple(row.get(n) for n in names) for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).repartition(3).write.parquet(table_path(root, name))
    return root


def test_post_stream_reads_a_folder_of_part_files(spark):
    members = [{"term": 115, "wiki_page": h, "handle": h, "party": "Democratic", "state": "Ohio"} for h in ("ann", "bob")]
    posts = [{"author": "ann", "line": i, "text": "RT @bob: so it is"} for i in range(20)]
    root = folder_with(spark, members=members, posts=posts)
    edges = [tuple(r) for r in post_stream_retweet_edges(spark, root).collect()]
    assert edges == [("ann", "bob", 20)]
    assert retweet_graph(spark, root).count() == 1


def test_sun_at_known_times(spark):
    times = spark.sql("select timestamp'2000-06-21 12:00:00' t union all select timestamp'2000-12-21 00:00:00'").orderBy("t")
    (_, june, high), (_, december, low) = times.select(*geo.solar_columns(F.col("t"))).collect()
    assert abs(high - 23.44) < 0.01 and abs(low + 23.44) < 0.01
    assert abs(june + 0.45) < 0.1 and abs(abs(december) - 180) < 1  # noon and midnight at Greenwich


def test_geostationary_view(spark):
    project = azimuthal_family()["geos"]
    rows = spark.sql("select -100d lon, 0d lat union all select -100d, 60d union all select 80d, 0d")
    x = [tuple(r) for r in rows.select(*project(F.col("lon"), F.col("lat"))).collect()]
    assert x[0] == (0.0, 0.0) and x[2] == (None, None)
    assert x[1][0] == 0 and abs(x[1][1] - 35785831 * math.atan(0.8660254 / (35785831 / R + 0.5))) < 1


def test_parallel_tracks_one_degree_apart(spark):
    fixes = [{"track_id": t, "name": t, "ts": None, "lat": lat, "lon": 10.0 + i, "max_wind_kt": 50, "status": "TS"}
             for t, lat in (("A", 3.9), ("B", 4.9)) for i in range(3)]
    fixes = [f | {"ts": datetime(2000, 1, 1 + i % 3)} for i, f in enumerate(fixes)]
    found = features.join_track_similarity(spark, folder_with(spark, tracks=fixes)).collect()
    assert [(r.track_a, r.track_b, round(r.hausdorff, 9)) for r in found] == [("A", "B", 1.0)]


def test_malformed_replies_are_rejected(spark):
    good = '{"query": {"pages": {"1": {"pageid": 1, "title": "A", "revisions": []}}}}'
    bad = ['{"query": {"pages": }}', '{"query": oops}', "{]}", '{"a": 1} {"b"}']
    rows = [{"term": 115, "page": str(i), "raw": raw} for i, raw in enumerate([good, *bad])]
    kept, rejected = wiki.decoded_replies(spark, folder_with(spark, wiki_pages=rows))
    assert (kept.count(), rejected.count()) == (1, len(bad))


def test_review_velocity_and_categories(spark):
    business = {"is_open": 1, "city": "X", "stars": 4.0}
    businesses = [business | {"business_id": "a", "name": "A", "categories": "Pizza, Bars, Pizza"},
                  business | {"business_id": "b", "name": "B", "categories": "Sushi Bars"},
                  business | {"business_id": "c", "name": "C", "categories": "Pizza", "is_open": 0}]
    given = [{"review_id": str(i), "business_id": b, "user_id": "u", "date": d, "text": ""} for i, (b, d) in enumerate(
        [("a", "2017-01-02"), ("a", "2017-01-09"), ("a", "2017-03-01"), ("c", "2017-03-01")])]
    root = folder_with(spark, businesses=businesses, reviews=[*given, given[0]])
    months = sorted(tuple(r) for r in reviews.business_review_velocity(spark, root).collect())
    assert months == [("a", "2017-01", 2, 2), ("a", "2017-03", 1, 3)]
    assert [(r.business_id, r.matched) for r in reviews.filter_any_category(spark, root).collect()] == [("a", ["Bars", "Pizza"])]


def test_elite_overlap(spark):
    users = [{"user_id": str(i), "elite": e} for i, e in enumerate(["2015,2016", "2015, 2017", "None", "2016,2016"])]
    rows = sorted(tuple(r) for r in reviewers.elite_overlap_by_year(spark, folder_with(spark, reviewers=users)).collect())
    assert rows == [(2015, 2, 2, 1, 0.5), (2016, 2, 1, 0, 0.0)]


def test_coordinates_are_decimal_numbers():
    good, bad = parse_one("POINT (1.5e0 -2)"), [parse_one(f"POINT ({x} 1)") for x in ("nan", "inf", "1_0")]
    assert good["error"] is None and all(b["error"] for b in bad)


def test_every_party_meets_every_community(spark):
    party = {"ann": "Democratic", "bob": "Democratic", "cat": "Republican", "dan": "Republican"}
    members = [{"term": 115, "wiki_page": h, "handle": h, "party": p, "state": "Ohio"} for h, p in party.items()]
    posts = [{"author": a, "line": 1, "text": f"RT @{b}: so it is"} for a, b in (("ann", "bob"), ("cat", "dan"))]
    found = {tuple(r) for r in party_community_confusion(spark, folder_with(spark, members=members, posts=posts)).collect()}
    assert found == {("Democratic", "ann", 2), ("Democratic", "cat", 0), ("Republican", "ann", 0), ("Republican", "cat", 2)}


def test_a_tag_listed_twice_counts_twice_in_the_ranking(spark, tmp_path):
    from hedonic.plans import reviews
    rows = [("b1", "Pizza, Pizza, Bars"), ("b2", "Bars,Cafes")]
    spark.createDataFrame(rows, "business_id string, categories string").write.parquet(str(tmp_path / "businesses.parquet"))
    scored = spark.createDataFrame([("b1",), ("b2",)], "business_id string")
    got = [(r.category, r.n) for r in reviews._top_categories(spark, str(tmp_path), scored).collect()]
    assert got == [("Pizza", 2), ("Bars", 2), ("Cafes", 1)]
    assert reviews.business_categories(spark, str(tmp_path), scored).count() == 4


def test_the_last_meridian_lies_in_the_last_zone(spark):
    from hedonic.functions.projections import utm_wgs84
    east, north = utm_wgs84(F.col("lon"), F.col("lat"))
    rows = spark.createDataFrame([(180.0, 10.0), (174.0, 10.0)], "lon double, lat double").select(east.alias("x"), north.alias("y")).collect()
    # Both edges of a zone lie equally far from its middle, at 500,000 metres.
    assert abs((rows[0].x - 500000) + (rows[1].x - 500000)) < 1e-6 and abs(rows[0].y - rows[1].y) < 1e-6


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corpus_is_one_text_per_group_read_back_unchanged(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/corpus"
    rows = spark.createDataFrame([("007", 1, "a\nb "), ("007", 2, ""), ("007", 3, "c"), ("Bars", 1, " d")], "g string, n int, t string")
    sinks.write_corpus(rows.repartition("g").sortWithinPartitions("g", "n"), "g", "t", path, separator=" ")
    assert {tuple(r) for r in sinks.read_corpus(spark, path, "g", "t", separator=" ").collect()} == {("007", "a\nb   c"), ("Bars", " d")}


def test_recommendations_shuffle_no_row_per_reviewer_friend_and_business(spark, sf0001):
    plan = plan_of(reviewers.friend_recommendations(spark, sf0001))
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\(user_id#\d+, business_id", plan)


def test_small_review_files_are_taken_together(spark):
    businesses = [{"business_id": "a", "is_open": 1}]
    given = [{"review_id": str(i // 2), "business_id": "a", "user_id": "u", "date": "2017-01-02", "text": "good"} for i in range(20)]
    lexicon = [{"word": "good", "happiness_rank": 1, "happiness_average": 7.0, "happiness_standard_deviation": 1.0}]
    root, state = folder_with(spark, businesses=businesses, reviews=given, lexicon=lexicon), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_review_stream(spark, root, state)
    assert spark.read.text(f"{state}/scores/_commits").count() == 1
    run_review_stream(spark, root, state + "/again", files_per_batch=1)
    assert spark.read.text(f"{state}/again/scores/_commits").count() == 3
    for path in (state, state + "/again"):
        assert latest_version(spark, f"{path}/scores").first()["n"] == 10


def test_interpolated_values_are_not_gathered_again_per_business(spark, sf0001):
    assert "keys=[business_id" not in plan_of(geo.grid_sample_bilinear(spark, sf0001))


def test_long_tracks_meet_once_as_candidates(spark, sf0001):
    plan = plan_of(features.join_track_similarity(spark, sf0001))
    assert "k_xmin" in plan and "k_ymax" in plan


def test_a_review_is_tokenized_once_for_all_its_categories(spark, monkeypatch):
    business = {"business_id": "a", "name": "A", "categories": "Pizza, Bars", "is_open": 1}
    review = {"review_id": "r", "business_id": "a", "user_id": "u", "date": "2017-01-02", "text": "good good pie"}
    monkeypatch.setattr(reviews, "_top_category_names", lambda *_: ["Pizza", "Bars"])
    clean, seen = reviews.terms.clean_review_tokens, []
    monkeypatch.setattr(reviews.terms, "clean_review_tokens", lambda df, *a: seen.append(df.count()) or clean(df, *a))
    root = folder_with(spark, businesses=[business], reviews=[review], stopwords=[{"word": "the"}])
    found = {(r["category"], r["word"], r["count"]) for r in reviews.category_term_weights(spark, root).collect()}
    assert found == {(c, w, n) for c in ("Pizza", "Bars") for w, n in (("good", 2), ("pie", 1))}
    assert seen == [1]


def test_small_post_files_are_taken_together(spark):
    members = [{"term": 115, "wiki_page": h, "handle": h, "party": "Democratic", "state": "Ohio"} for h in ("ann", "bob")]
    posts = [{"author": "ann", "line": i, "text": "RT @bob: so it is"} for i in range(20)]
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_post_stream(spark, folder_with(spark, members=members, posts=posts), state)
    assert spark.read.text(f"{state}/edges/_commits").count() == 1


def test_texts_are_not_sorted_by_business(spark, sf0001):
    given = spark.read.parquet(table_path(sf0001, "reviews"))
    assert "ShuffledHashJoin" in plan_of(reviews.prep.reviews_in_band(given))
