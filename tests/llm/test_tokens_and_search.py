"""Token ids, packing, the token store, near duplicates and vector search against brute force and round trips."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hedonic.llm import near_duplicates, packing, range_coder, segmentation, token_store, tokens, vector_search
from hedonic.session import stage_path
from pyspark.sql import functions as F

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a  b", " x", "x ", "x \n y", "don't DON'T 'tis", "cafés = a≠b", "<|endoftext|> a<|startoftext|>b",
       "中文 中", "İstanbul ΣΑΣ ß", "a b c", "1234 5.6 a1b2 $5!", "!!  ??", "\x00 \x1c a", "tab\tx\r\ny\n\nz \n", "😀 a😀b ",
       "\n a", "same words", "same words", "word " * 3000]


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def plain_ids(name, text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    encoder = tokens.encoder(tokens.read_tokenizer(os.path.join(TOKENIZERS, name)))
    ids, offsets = encoder.encode(pa.array(["cut off", *ODD]).slice(1))
    for text, a, b in zip(ODD, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == plain_ids(name, text, 0)[:-1].tolist(), text


def test_fullest_choice_equals_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(200):
        counts = {int(n): int(rng.integers(1, 3)) for n in rng.integers(1, 30, 5)}
        chosen = packing.fullest(counts, 32)
        assert chosen[max(counts)] >= 1 and all(chosen[n] <= counts[n] for n in chosen)
        sums = [sum(n * k for n, k in zip(counts, ks)) for ks in product(*(range(c + 1) for c in counts.values())) if ks[list(counts).index(max(counts))]]
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= 32)


def test_packing_holds_every_id_once(spark):
    texts = [*ODD, *["just the same length"] * 700]
    pieces = packing.pack(docs_of(spark, texts).coalesce(1), os.path.join(TOKENIZERS, "byte_bpe_50k.json")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, bytes(p.ids)))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in enumerate(texts):
        assert b"".join(ids for _, ids in sorted(by_doc[doc_id])) == plain_ids("byte_bpe_50k.json", text, 0).tobytes()
    fills = []
    for places in by_sequence.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
        fills.append(sum(n for _, n in places))
    assert sorted(fills)[1:] == [1024] * (len(fills) - 1)
    assert packing.pack(docs_of(spark, []), os.path.join(TOKENIZERS, "byte_bpe_50k.json")).count() == 0


def test_range_coder_round_trip():
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 65536, n) for n in (0, 1, 2, 3000)] + [np.zeros(4096, int), np.full(500, 65535), rng.integers(0, 3, 900)]
    codes = range_coder.encode(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, range_coder.decode(codes, [len(b) for b in blocks])))
    assert np.array_equal(range_coder.decode(codes[3:4], [3000])[0], blocks[3])  # a block alone
    assert len(codes[4]) < 100
    with pytest.raises(ValueError):
        range_coder.encode([np.array([65536])])


def test_token_store_round_trip_and_damage(spark):
    path = stage_path(spark, "test", "store")
    token_store.write_store(docs_of(spark, ODD).repartition(3), path, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    rows, at = sorted(token_store.read_store(spark, path).collect()), 0
    for row, text in zip(rows, ODD, strict=True):
        ids = plain_ids("word_bpe_49k.json", text, 1)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (at, len(ids), ids.tobytes())
        at += len(ids)
    page = bytearray(token_store.pack_blocks([np.arange(5000)])[0])  # damaged on purpose
    page[40] ^= 1
    with pytest.raises(ValueError):
        token_store.read_blocks([bytes(page)])


def brute_components(texts, width):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and least[i] != least[j]:
                old, new = max(least[i], least[j]), min(least[i], least[j])
                least = [new if x == old else x for x in least]
    return [(i, len(s), least[i]) for i, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(100)]
    texts = [None, "", " \t", "Two words", "two WORDS", "x y z", "a b c d e"]
    for _ in range(120):  # one family in which many pairs are not similar
        words = list(base)
        for place in rng.choice(100, rng.integers(0, 6), replace=False):
            words[place] = f"v{rng.integers(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{k}_{i}" for i in range(50)) for k in range(5)] * 2
    monkeypatch.setattr(near_duplicates, "CHUNK_CLASSES", 25)  # several chunks, as in a large family
    found = near_duplicates.near_duplicates(docs_of(spark, texts), width=5)
    assert sorted(tuple(r)[:3] for r in found.collect()) == brute_components(texts, 5)
    kept = near_duplicates.keep_one_of_each(docs_of(spark, texts).union(docs_of(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in brute_components(texts, 5)})
    assert near_duplicates.near_duplicates(docs_of(spark, [])).count() == 0


def test_copies_without_an_id_keep_their_links(spark):
    long = [" ".join(f"{c}{i}" for i in range(50)) for c in "ab"]
    rows = [(None, long[0]), (7, long[0]), (5, long[0] + " more"), (None, long[1]), (9, long[1] + " more")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 5), (0, 9), (5, 5), (7, 5), (9, 9)]


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:1000] = vectors[50]  # a much repeated vector
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for query in range(0, 3000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores.round(12)))[:5]
        hits += len(set(best.tolist()) & {v for v, _ in found[query]})
        assert all(abs(scores[v] - s) < 1e-12 for v, s in found[query]) and len(found[query]) == 5
    assert hits >= 0.9 * 5 * 60 and set(found) == set(range(0, 3000, 50))
    assert [v for v, _ in found[50]] == [100, 101, 102, 103, 104]
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0
    assert len(vector_search.nearest(frame.where("vec_id < 3"), F.lit(True)).collect()) == 6


def test_segmentations_are_the_best_of_all(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    with open(model, "rb") as file:
        pieces = segmentation.Pieces(file.read())

    def every(word):
        if not word:
            return [0.0]
        return [piece[1] + rest for end in range(1, len(word) + 1) if (piece := pieces.by_text.get(word[:end]))
                for rest in every(word[end:])]

    for word in ("▁there", "▁and,", "▁a"):
        assert [s for s, _ in pieces.best(word, 4)] == sorted(every(word), reverse=True)[:4]
    totals = sorted((a + b + c for a in every("▁then") for b in every("▁we") for c in every("▁sing")), reverse=True)[:5]
    texts = ["then we sing", *ODD]
    rows = segmentation.segment(docs_of(spark, texts), model, 5).collect()
    assert [r.score for r in sorted(rows) if r.doc_id == 0] == totals
    assert all(r.text == (texts[r.doc_id] or "") for r in rows) and {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(zlib.crc32(r.ids) is not None and len(r.ids) == 4 * r.n_pieces for r in rows)


def test_many_words_are_segmented_as_each_one_alone():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        pieces = segmentation.Pieces(file.read())
    words = ["▁", "▁the", "▁segmentation", "▁été", "▁a\U0001F9FFb", "▁the", "▁" + "longword" * 9, "▁\n\n\t", "▁\U000F0000", "▁xqzjk,"]
    for some in (words, words[:1], words[4:5], []):
        scores, losses, ids, starts, lengths = pieces.firsts(pa.array(some, pa.large_string()))
        found = [(s, loss, ids[a:a + n].tolist()) for s, loss, a, n in zip(scores, losses, starts, lengths)]
        assert found == [pieces.first(word) for word in some]
