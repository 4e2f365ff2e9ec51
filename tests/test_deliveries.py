"""Delivered files: posts by author, rosters and review dumps (all rows are made up for the test)."""

from __future__ import annotations

import tempfile

from hedonic.plans.audits import audit_reviews
from hedonic.plans.posts import posts_with_party
from hedonic.sources import sinks


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_posts_survive_their_files_whatever_the_author_is_called(spark):
    names = ["plain", 'a/b "c", d', "Jos\u00e9 \u6f22", "100%~+*", "2017", " x "]
    texts = ["first", "", "  b, \"c\" ", "one\rtwo\r\nthree", ""]
    posts = spark.createDataFrame([(a, i, t) for a in names + ["unlisted"] for i, t in enumerate(texts)],
                                  "author string, line long, text string")
    members = spark.createDataFrame([("D", a) for a in names] + [("R", "plain"), ("R", "plain"), ("R", None), ("R", "PLAIN")],
                                    "party string, handle string")
    got = posts_with_party(spark, sinks.write_author_lines(posts, _folder()), sinks.write_roster(members, _folder()))
    lines = ["first", "", "  b, \"c\" ", "one", "two", "three", ""]
    want = [(a, i, p, t) for a, p in [(a, "D") for a in names] + [("plain", "R")] for i, t in enumerate(lines, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_audit_counts_each_fault(spark):
    good = ("b1", "u1", "fine", "2017-02-28 10:00:00")
    rows = [("r1", *good), ("r1", *good), ("r1", *good), ("r2", "B1", "u1", "ok", "2017-02-30 10:00:00"),
            ("r3", "b1", "u9", " \u3000\n", "2017-02-28"), ("r4", "b1", "u1", "", "2017-02-28 10:00:00\n")]
    dump = spark.createDataFrame(rows, "review_id string, business_id string, user_id string, text string, date string")
    got = audit_reviews(spark, sinks.write_jsonl(dump.repartition(3), _folder()), spark.createDataFrame([("b1",)], "business_id string"),
                        spark.createDataFrame([("u1",)], "user_id string"))
    assert {r.check_name: r.n_rows for r in got.collect()} == {
        "delivered": 6, "repeated": 2, "unknown_business": 1, "unknown_reviewer": 1, "blank_text": 2, "bad_date": 3}
