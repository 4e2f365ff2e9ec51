"""The best segmentations of texts into the pieces of a SentencePiece model.

Pieces and their scores come from a model file; a segmentation scores the sum of its
pieces. Words never share a piece, so each distinct word goes through a forward Viterbi pass
once, which gives the best score up to every position and what the second best
segmentation loses. The best segmentations of a text differ from its very best one in
the few words that lose least. For those, an A* search from the end of the word
backwards uses the forward scores as its exact estimate, so that complete segmentations
leave the queue in order of score.

Odd rows: null and empty texts have one segmentation, without pieces; a text has
fewer segmentations than asked for if there are no more; repeated rows each get their
own. The mark that pieces use for a space decodes as a space.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tokens import gather, text_batches, unsliced

SPACE = "▁"
CACHED_WORDS = 200_000
# Bytes of text segmented at once; larger batches share more words.
TEXT_BYTES = 24 << 20
ROWS_AT_ONCE = 512
# Words up to this length go through the forward pass many at a time.
SHORT_WORD = 32
PARTS_AT_ONCE = 1 << 20
SCHEMA = "doc_id long, rank int, score double, n_pieces long, ids binary, text string"


class Pieces:
    """A model's pieces: ``ids`` and scores by text, and the bytes of all ids, one after the other."""

    def __init__(self, model: bytes):
        import sentencepiece

        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = reader.vocab_size()
        spelt = [b""] * size
        self.by_text: dict[str, tuple[int, float]] = {}
        self.byte_ids: dict[int, int] = {}
        for i in range(size):
            text = reader.id_to_piece(i)
            if reader.is_byte(i):
                self.byte_ids[int(text[1:-1], 16)] = i
                spelt[i] = bytes([int(text[1:-1], 16)])
            elif not reader.is_control(i) and not reader.is_unknown(i):
                self.by_text[text] = (i, reader.get_score(i))
                spelt[i] = text.replace(SPACE, " ").encode()
        self.bytes = np.frombuffer(b"".join(spelt), np.uint8)
        self.lengths = np.array([len(b) for b in spelt])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.texts = pa.array(self.by_text, pa.large_string())
        self.ids = np.array([i for i, _ in self.by_text.values()], np.uint32)
        self.scores = np.array([*(score for _, score in self.by_text.values()), -np.inf])  # the last is that of no piece
        self.longest = max(map(len, self.by_text))
        # The longest piece that ends in these three characters; without one, only two can be a piece.
        self.reach: dict[str, int] = {}
        for text in self.by_text:
            self.reach[text[-3:]] = max(self.reach.get(text[-3:], 2), len(text))
        # A character without a piece of its own is spelt in bytes, which costs more than any piece.
        self.byte_score = min(s for _, s in self.by_text.values() if s > -1e8) - 10
        self.known: dict[str, list[tuple[float, tuple[int, ...]]]] = {}

    def arcs(self, word: str, end: int) -> Iterator[tuple[int, tuple[int, ...], float]]:
        """The pieces that end at a position: where they start, their ids and score."""
        for start in range(max(0, end - self.longest), end):
            if piece := self.by_text.get(word[start:end]):
                yield start, (piece[0],), piece[1]
        if word[end - 1] not in self.by_text:
            yield end - 1, tuple(self.byte_ids[b] for b in word[end - 1].encode()), self.byte_score

    def first(self, word: str) -> tuple[float, float, list[int]]:
        """The best segmentation's score, what the second best loses against it, and the ids of the best.

        One pass keeps the best and the second best score up to each position.
        """
        get, reach, bests, seconds, came = self.by_text.get, self.reach.get, [0.0], [-np.inf], [None]
        for end in range(1, len(word) + 1):
            best = second = -np.inf
            choice = None
            longest = reach(word[end - 3:end], 2) if end > 3 else end
            for start in range(end - longest if end > longest else 0, end):
                if piece := get(word[start:end]):
                    score = bests[start] + piece[1]
                    if score > best:
                        other = seconds[start] + piece[1]
                        second = other if other > best else best
                        best, choice = score, (start, piece[0])
                    elif score > second:
                        second = score
            if word[end - 1] not in self.by_text:
                score, other = bests[-1] + self.byte_score, seconds[-1] + self.byte_score
                if score > best:
                    best, second, choice = score, max(best, other), (end - 1, None)
                else:
                    second = max(second, score)
            bests.append(best)
            seconds.append(second)
            came.append(choice)
        ids, end = [], len(word)
        while end:
            start, piece = came[end]
            ids += [piece] if piece is not None else [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
            end = start
        return bests[-1], bests[-1] - seconds[-1], ids[::-1]

    def firsts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``first`` gives, for many words: scores, losses, all ids, and where each word's ids start and how many they are."""
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        scores, losses = np.zeros(len(words)), np.zeros(len(words))
        order, ids, lengths = [], [], []
        alone = [np.flatnonzero(sizes > SHORT_WORD)]
        for size in np.unique(sizes[sizes <= SHORT_WORD]).tolist():
            members = np.flatnonzero(sizes == size)
            spans = [(start, end) for end in range(1, size + 1) for start in range(max(0, end - self.longest), end)]
            step = PARTS_AT_ONCE // len(spans)
            for at in range(0, len(members), step):
                own = members[at:at + step]
                best, loss, known, taken, pieces = self._side_by_side(words.take(pa.array(own)), size, spans)
                scores[own], losses[own] = best, loss
                alone.append(own[~known])
                order.append(own[known])
                ids.append(pieces[known][taken[known]])
                lengths.append(taken[known].sum(axis=1))
        rest = np.concatenate(alone)
        for i, word in zip(rest.tolist(), words.take(pa.array(rest)).to_pylist()):
            scores[i], losses[i], own_ids = self.first(word)
            ids.append(np.array(own_ids, np.uint32))
            lengths.append(np.array([len(own_ids)]))
        placed = np.zeros(len(words), np.int64)
        placed[np.concatenate([*order, rest])] = np.arange(len(words))
        counts = np.concatenate([np.zeros(0, np.int64), *lengths])
        return (scores, losses, np.concatenate([np.zeros(0, np.uint32), *ids]), (np.cumsum(counts) - counts)[placed], counts[placed])

    def _side_by_side(self, words: pa.Array, size: int, spans: list[tuple[int, int]]) -> tuple[np.ndarray, ...]:
        """The forward pass over words of one length.

        Gives scores, losses, whether all characters of a word are pieces (else the rest does
        not count), and per word and character whether a piece ends there, and its id.
        """
        parts = pa.concat_arrays([pc.utf8_slice_codeunits(words, start, end) for start, end in spans])
        found = pc.fill_null(pc.index_in(parts, value_set=self.texts), -1).to_numpy().reshape(len(spans), -1)
        bests, seconds = np.full((2, size + 1, len(words)), -np.inf)
        bests[0] = 0
        came = np.zeros((size + 1, len(words)), np.int64)
        known = np.ones(len(words), bool)
        for k, (start, end) in enumerate(spans):
            gain = self.scores.take(found[k], mode="wrap")
            score, best = bests[start] + gain, bests[end]
            came[end][score > best] = k
            seconds[end] = np.maximum(np.maximum(seconds[end], seconds[start] + gain), np.minimum(score, best))
            bests[end] = np.maximum(score, best)
            if end - start == 1:
                known &= found[k] >= 0
        lanes, starts = np.arange(len(words)), np.array([start for start, _ in spans])
        taken, pieces = np.zeros((len(words), size), bool), np.zeros((len(words), size), np.uint32)
        lanes, ends = lanes[known], np.full(int(known.sum()), size)
        while len(lanes):
            chosen = came[ends, lanes]
            taken[lanes, ends - 1], pieces[lanes, ends - 1] = True, self.ids[found[chosen, lanes]]
            ends = starts[chosen]
            lanes, ends = lanes[ends > 0], ends[ends > 0]
        with np.errstate(invalid="ignore"):
            return bests[-1], bests[-1] - seconds[-1], known, taken, pieces

    def best(self, word: str, count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``count`` best segmentations of a word with their scores, best first."""
        if (known := self.known.get(word)) is not None:
            return known
        lattice = [[], *(list(self.arcs(word, end)) for end in range(1, len(word) + 1))]
        ahead = [0.0]
        for arcs in lattice[1:]:
            ahead.append(max(ahead[start] + score for start, _, score in arcs))
        queue, found, order = [(-ahead[-1], 0, len(word), 0.0, ())], [], 0
        while queue and len(found) < count:
            _, _, end, behind, ids = heappop(queue)
            if end == 0:
                found.append((behind, ids))
                continue
            for start, piece, score in lattice[end]:
                order += 1  # equal scores leave in the order they came
                heappush(queue, (-(ahead[start] + score + behind), order, start, score + behind, piece + ids))
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        self.known[word] = found
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that every text begins with."""
        return gather(self.bytes, self.starts, self.lengths, ids)[0].tobytes().decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def pieces_of(model: bytes, count: int) -> Pieces:
    """The pieces of a model, read once per process; segmentations are kept for one ``count``."""
    return Pieces(model)


def combined(choices: Callable, codes: np.ndarray, losses: np.ndarray, count: int) -> list[tuple[float, dict[int, tuple[int, ...]]]]:
    """The least total losses of a text against its best segmentation, with the words that may differ and their choices.

    ``choices`` gives the best segmentations of a word by its code.
    ``count`` segmentations cannot involve more than the ``count - 1`` words whose
    second choices cost least: changing each of those alone is cheaper.
    """
    options = [(0.0, {})]
    if count > 1 and len(codes):
        least = losses[codes]
        for place in np.argsort(least, kind="stable")[:count - 1] if len(codes) <= count else np.sort(
                np.argpartition(least, count - 2)[:count - 1]):
            own = choices(codes[place])
            options = nsmallest(count, [
                (loss + own[0][0] - own[k][0], chosen | {int(place): own[k][1]})
                for loss, chosen in options for k in range(len(own))], key=lambda option: option[0])
    return options


def spliced(ids: np.ndarray, bounds: np.ndarray, changed: dict[int, tuple[int, ...]]) -> np.ndarray:
    """``ids`` with those of the changed words replaced; word ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""
    parts, at = [], 0
    for place in sorted(changed):
        parts += [ids[at:bounds[place]], np.array(changed[place], ids.dtype)]
        at = bounds[place + 1]
    return np.concatenate([*parts, ids[at:]])


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.binary(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in SCHEMA.split(", ")])


def _segmented(model: bytes, count: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model, count)
        for batch in text_batches(batches, TEXT_BYTES):
            texts = unsliced(pc.fill_null(batch["text"].cast(pa.large_string()), ""))
            split = pc.split_pattern(texts, " ")
            coded = pc.dictionary_encode(split.flatten())
            codes, offsets = coded.indices.to_numpy(), split.offsets.to_numpy()
            words = pc.binary_join_element_wise(pa.scalar(SPACE, texts.type), coded.dictionary, pa.scalar("", texts.type))
            best, losses, distinct, starts, lengths = pieces.firsts(words)
            ids, bounds = gather(distinct, starts, lengths, codes)

            def choices(code: int) -> list[tuple[float, tuple[int, ...]]]:
                return pieces.best(words[int(code)].as_py(), count)

            out = []
            for doc, a, b, size in zip(batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:],
                                       pc.binary_length(texts).to_pylist()):
                b = b if size else a
                own, own_ids, own_bounds = codes[a:b], ids[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
                top = float(best[own].sum())
                for rank, (loss, changed) in enumerate(combined(choices, own, losses, count), 1):
                    flat = spliced(own_ids, own_bounds, changed)
                    out.append((doc, rank, top - float(loss), len(flat), flat.astype("<u4").tobytes(), pieces.decode(flat)))
                if len(out) >= ROWS_AT_ONCE:
                    yield _columns(out)
                    out = []
            if out:
                yield _columns(out)
    return run


def segment(docs: DataFrame, model_file: str, count: int = 3) -> DataFrame:
    """Up to ``count`` segmentations of each text, best first.

    Per row: ``doc_id``, ``rank`` from 1, ``score``, ``n_pieces``, ``ids`` as
    little-endian unsigned 32-bit integers, and the ``text`` that they decode to.
    """
    with open(model_file, "rb") as file:
        return docs.select("doc_id", "text").mapInArrow(_segmented(file.read(), count), SCHEMA)


def segmentation_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The three best segmentations of every document, with checksums of their ids and decoded texts."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segment(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return found.select("doc_id", "rank", "score", "n_pieces", F.crc32("ids").alias("ids_crc32"),
                        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
