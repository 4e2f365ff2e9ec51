"""Raw-format readers on small files written here (all texts are made up for the test)."""

from __future__ import annotations

import os
import tempfile

from hedonic.plans import geo
from hedonic.sources.files import parse_grid_files, read_author_lines, read_whole_files
from hedonic.sources.tables import read_table


def test_author_lines(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(root, "RepExample"), "w", encoding="utf-8") as f:
        f.write("first post\r\nRT @Other: second\nthird &amp; last\n")
    rows = sorted((r["author"], r["line"], r["text"]) for r in read_author_lines(spark, root).collect())
    assert rows == [("RepExample", 0, "first post"), ("RepExample", 1, "RT @Other: second"),
                        ("RepExample", 2, "third &amp; last")]


def test_whole_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "115"))
    with open(os.path.join(root, "115", "Some_Page.txt"), "w", encoding="utf-8") as f:
        f.write('{"query": {"pages": {}}}\nsecond line')
    rows = read_whole_files(spark, root).collect()
    assert [(r["term"], r["page"]) for r in rows] == [(115, "Some_Page")]
    assert rows[0]["raw"].endswith("second line")


def test_grid_files_with_comments_exponents_and_a_missing_line(spark):
    # Made-up fields: the first lacks its last line, the second has CR LF, the third has no axes.
    files = {
        "a/h_1_data.txt": "# height\n  1.5   2e+01\nnan 4\n", "a/h_1_lons.txt": "0\n5\n", "a/h_1_lats.txt": "-90\n0\n90\n",
        "a/h_2_data.txt": "7 8\r\n", "a/h_2_lons.txt": "20\r\n380\r\n", "a/h_2_lats.txt": "45.5\r\n",
        "a/h_3_data.txt": "1 2\n",
    }
    got = parse_grid_files(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2], r[1])) == [
        ("a/h_1", 0, 0, 0.0, -90.0, 1.5), ("a/h_1", 1, 0, 5.0, -90.0, 20.0), ("a/h_1", 0, 1, 0.0, 0.0, None),
        ("a/h_1", 1, 1, 5.0, 0.0, 4.0), ("a/h_1", 0, 2, 0.0, 90.0, None), ("a/h_1", 1, 2, 5.0, 90.0, None),
        ("a/h_2", 0, 0, 20.0, 45.5, 7.0), ("a/h_2", 1, 0, 380.0, 45.5, 8.0)]


def test_grid_job_reads_every_delivered_field(spark, sf0001):
    cells = geo.grid_ingest(spark, sf0001)
    fields = {r.path[:-9] for r in read_table(spark, sf0001, "grid_files").collect() if r.path.endswith("_data.txt")}
    assert {r.grid_id for r in cells.select("grid_id").distinct().collect()} == fields
    assert cells.where("lon is null or lat is null").count() == 0 and cells.where("value is not null").count() > 0
