"""Rows that must not get lost or decide for all others: shared ids, odd vectors, labels without texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hedonic.llm import near_duplicates, quality_classifier, vector_search


def words(start, count=60):
    return " ".join(f"word{start + k}" for k in range(count))


def test_texts_that_share_an_id_are_told_apart(spark):
    one, other = words(0), words(1000)
    rows = [(1, one, "a"), (1, other, "b"), (2, other + " end", "c"), (3, words(2000), "d"), (3, words(2000), "d"), (4, None, "e"), (5, "", "f"),
            (None, one, "g"), (6, one, "h")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, `class` string")).collect()
    assert sorted((r.doc_id or 0, r["class"]) for r in kept) == [(0, "g"), (1, "a"), (1, "b"), (3, "d"), (4, "e"), (5, "f")]
    unique = spark.createDataFrame([r for r in rows if r[0] and r[2] != "b"], "doc_id long, text string, root string")
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(unique).collect()) == [1, 2, 3, 4, 5]
    assert near_duplicates.keep_one_of_each(unique.limit(0)).collect() == []


def test_vectors_of_another_length_are_left_out(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 8)).tolist()
    vectors[0] = vectors[0][:5]
    vectors[50] = [1e-170 * x for x in vectors[49]]  # as near to its neighbour as can be, however small
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = vector_search.nearest(rows, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == 19 * 5 and {r.query_id for r in found} == set(range(10, 200, 10))
    assert [(r.vec_id, round(r.score, 9)) for r in found if r.query_id == 50 and r["rank"] == 1] == [(49, 1.0)]


def test_a_small_sample_still_knows_both_classes(spark):
    good, bad = [(i, f"calm river {i % 7} flows past green hills") for i in range(300)], [(i, f"BUY now !!! {i % 7} cheap $$$") for i in range(300, 600)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)] + [(i, 1) for i in range(1000, 6000)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels, sample_size=20)
    scores = docs.select("doc_id", quality_classifier.score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= quality_classifier.THRESHOLD) == (r.doc_id < 300) for r in scores)
    one_class = quality_classifier.train(docs, labels.where("quality = 0"))
    assert {r.score < 0.01 for r in docs.select(quality_classifier.score(F.col("text"), one_class).alias("score")).collect()} == {True}
    assert quality_classifier.train(docs.limit(0), labels).shift > 0
