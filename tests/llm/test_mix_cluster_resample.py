"""Source mixing, centroid clustering and importance resampling against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hedonic.llm import clustering, mixing, resampling

ODD = [None, "", "  \n", "A-b 9x Éa", "one", "two words", "same text here", "same text here", "中文 text\x00end", "w " * 5000, "x" * 70000 + " end"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def level_targets(sizes, weights, share, most):
    """Targets by handing out what is left over again and again."""
    targets, capped, left = dict.fromkeys(sizes, 0.0), set(), share * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in capped]
        each = left / sum(weights[s] for s in open_) if open_ else 0
        over = [s for s in open_ if weights[s] * each > most * sizes[s]]
        if not over:
            return {**targets, **{s: weights[s] * each for s in open_}}
        for s in over:
            targets[s], left = most * sizes[s], left - most * sizes[s]
            capped.add(s)


SOURCE_DOCS = [(i, f"{i} " * (i % 97), ["b", "a", None, "é", "b", "b"][i % 6], "x") for i in range(400)] + [
    (1000 + i, t, "odd", "x") for i, t in enumerate(ODD)] + [(2000, "twice over", "b", "x"), (2000, "twice over", "b", "x"), (None, "no id", "b", "x")]
SOURCE_SCHEMA = "doc_id long, text string, source string, slot string"


@pytest.mark.parametrize("block", [7, 1024])
def test_mix_meets_its_targets(spark, block):
    docs = spark.createDataFrame(SOURCE_DOCS, SOURCE_SCHEMA)
    rows = mixing.words_taken(docs, block=block).collect()
    assert len(rows) == len(SOURCE_DOCS)
    source_of = {d[0]: d[2] for d in SOURCE_DOCS}
    size = {d[0]: len(WORD.findall(d[1] or "")) for d in SOURCE_DOCS}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == size[r.doc_id] and 0 <= r.taken <= 2 * r["size"]
        sizes[source_of[r.doc_id]] += r["size"]
        taken[source_of[r.doc_id]] += r.taken
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = level_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and math.isclose(r.target, want[source], rel_tol=1e-9)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in names)
    again = mixing.words_taken(docs.repartition(5), block=block).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


def test_every_stretch_of_the_mix_holds_the_sources_in_their_shares(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{i}_{k}" for k in range(50)), "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    pieces = sorted(mixing.mix(docs, weights=(3, 1), share=1.0, block=20).collect())
    text = {i: [f"{i}_{k}" for k in range(50)] for i in range(400)}
    for p in pieces:
        assert p.text.split(" ") == text[p.doc_id][p.first_word:p.first_word + len(p.text.split(" "))]
    last = pieces[-1].slot
    for part in range(4):
        here = Counter()
        for p in pieces:
            if part * last / 4 <= p.slot < (part + 1) * last / 4:
                here["ab"[p.doc_id % 2]] += len(p.text.split(" "))
        assert 0.7 < here["a"] / sum(here.values()) < 0.8


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame(SOURCE_DOCS, SOURCE_SCHEMA)
    assert mixing.words_taken(docs.limit(0)).collect() == [] and mixing.mix(docs.limit(0)).collect() == []
    assert [r.taken for r in mixing.words_taken(docs.where("doc_id in (1000, 1001)")).collect()] == [0, 0]


def test_clusters_equal_those_of_comparing_every_pair(spark):
    rng = np.random.default_rng(3)
    kept = [(i, (rng.integers(0, 3) + rng.normal(0, 0.5, 64)).tolist()) for i in range(300)]
    kept += [(300 + i, kept[7][1]) for i in range(40)] + [(400, [0.0] * 64), (401, [-0.25] * 64), (401, [-0.25] * 64)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [math.nan] * 64), (904, [math.inf] + [0.0] * 63), (905, [None] + [0.0] * 63), (906, [1e300] * 64)]
    rows = spark.createDataFrame(kept + odd, "vec_id long, embedding array<double>").repartition(4)
    found, centroids = clustering.cluster(rows)
    vectors = np.floor(64 * np.array([v for _, v in kept])).astype(np.int64)
    order = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"1:{kept[i][0]}".encode()).hexdigest())[:16]
    want = vectors[order]
    for turn in range(4):
        apart = ((vectors[:, None] - want[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if turn < 3:
            want = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else want[c] for c in range(16)])
    assert (centroids == want).all()
    assert Counter(map(tuple, found.collect())) == Counter(zip([i for i, _ in kept], nearest.tolist(), apart.min(axis=1).tolist()))
    few, start = clustering.cluster(rows.where("vec_id in (400, 902)"))
    assert [tuple(r) for r in few.collect()] == [(400, 0, 0)] and len(start) == 1
    assert clustering.cluster(rows.where("vec_id >= 900"))[0].collect() == []


def plain_features(text):
    words = PLAIN.findall(ascii_lower(text or ""))
    return len(words), [zlib.crc32(" ".join(words[a:a + n]).encode()) % 10000 for n in (1, 2, 3) for a in range(len(words) - n + 1)]


def test_buckets_from_running_checksums_equal_those_of_each_run():
    buckets, owner, n_words = resampling.features(pa.array(["cut off", *ODD]).slice(1))
    for i, text in enumerate(ODD):
        assert (n_words[i], sorted(buckets[owner == i].tolist())) == (plain_features(text)[0], sorted(plain_features(text)[1]))


def test_drawn_documents_equal_those_of_plain_counts(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words[:100 + 200 * (i % 2)], rng.integers(10, 60))) for i in range(500)] + ODD
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    target = [" ".join(rng.choice(words[:50], 40)) for _ in range(20)] + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string").repartition(6)
    found = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()}
    all_of, wanted = Counter(b for t in texts for b in plain_features(t)[1]), Counter(b for t in target for b in plain_features(t)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (all_of.total() + 10000) / ((all_of[b] + 1) * (wanted.total() + 10000)))) for b in range(10000)]
    want, long_enough = {}, []
    for i, text in enumerate(texts):
        n_words, buckets = plain_features(text)
        weight, h = sum(gain[b] for b in buckets), int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = (len(buckets), weight, score, None)
        long_enough += [(-score, i)] if n_words >= 20 else []
    for rank, (_, i) in enumerate(sorted(long_enough)[:30 * len(long_enough) // 100], 1):
        want[i] = (*want[i][:3], rank)
    assert found == want
    empty = spark.createDataFrame([], "text string")
    assert resampling.resample(docs.limit(0), empty).collect() == []
    assert resampling.resample(docs, empty).count() == len(texts)
