"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Texts of a corpus share most of their words, so each batch is cut into words, those
not seen before are encoded once, and the ids are put together again. The cuts lie
only where the tokenizer never joins what stands on either side, hence the ids are
exactly those of encoding each whole text (``tests/llm/test_tokens.py`` compares
the two). Two kinds of vocabulary are known: those that mark the end of a word and
drop white space, and byte-level ones whose words carry the space before them.
Any other tokenizer file encodes every text whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A letter before ASCII punctuation other than the apostrophe, which starts contractions.
LETTER_MARK = r"(\pL)([!-&(-/:-@\[-`{-~])"
# Words that are a single pre-token: letters only, one digit, or such punctuation only.
PLAIN_WORD = r"^(\pL+|[0-9]|[!-&(-/:-@\[-`{-~]+)$"
# A space, then text that begins and ends with a visible character.
PLAIN_SPACED = r"^ [!-~\x{A1}-\x{167F}\x{3001}-\x{D7FF}]((?s:.*)[!-~\x{A1}-\x{167F}\x{3001}-\x{D7FF}])?$"
WORDS_AT_ONCE = 2000
WORDS_REMEMBERED = 1 << 19  # by each process; more are forgotten and learnt anew
BATCH_BYTES = 4 << 20


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file; functions that run on executors take this, not the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer definition, built once per process."""
    return Encoder(definition)


def text_batches(batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column holds about ``size`` bytes at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def unsliced(texts: pa.Array) -> pa.Array:
    """A copy that starts at its buffers' start; some string functions misread slices of an array."""
    return texts.take(pa.array(np.arange(len(texts))))


class Encoder:
    """Encodes batches of texts into one array of ids and the offsets of each text in it."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        model = json.loads(definition)["model"]
        vocab = self.tokenizer.get_vocab()
        self.size = max(vocab.values()) + 1
        suffix = model.get("end_of_word_suffix")
        self.kind = "words" if suffix else "spaced" if "Ġthe" in vocab else "whole"
        # Ids that end a word, or that begin one.
        self.edge = np.zeros(self.size, bool)
        for token, i in vocab.items():
            self.edge[i] = token.endswith(suffix) if suffix else token.startswith("Ġ")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` (uint32) of all texts and ``offsets`` (one more than texts); a null text is empty."""
        texts = unsliced(pc.fill_null(texts.cast(pa.large_string()), ""))
        if self.kind == "whole":
            return self._each(texts.to_pylist())
        if self.kind == "words":
            return self._from_words(texts)
        # Two spaces in a row may be one token; such texts are encoded whole.
        apart = pc.match_substring(texts, "  ").to_numpy(zero_copy_only=False)
        if not apart.any():
            return self._from_spaced(texts)
        parts = [self._from_spaced(texts.filter(pa.array(~apart))), self._each(texts.filter(pa.array(apart)).to_pylist())]
        order = np.concatenate([np.flatnonzero(~apart), np.flatnonzero(apart)])
        ids = np.concatenate([p[0] for p in parts])
        lengths = np.concatenate([np.diff(p[1]) for p in parts])
        return gather(ids, np.cumsum(lengths) - lengths, lengths, np.argsort(order))

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        offsets = np.zeros(len(found) + 1, np.int64)
        np.cumsum([len(x) for x in found], out=offsets[1:])
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(offsets[-1]))
        return ids, offsets

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), LETTER_MARK, r"\1 \2")
        return self._from_pieces(pc.ascii_split_whitespace(apart), PLAIN_WORD)

    def _from_spaced(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._from_pieces(pc.split_pattern(texts, " "), PLAIN_SPACED, spaced=True)

    def _from_pieces(self, pieces: pa.Array, plain: str, spaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Encodes lists of words through their distinct words."""
        ends = pieces.offsets.to_numpy()
        coded = pc.dictionary_encode(pieces.flatten())
        codes, words = coded.indices.to_numpy(), coded.dictionary
        if spaced:
            # Words after the first of each text get their space back; the first ones are words of their own.
            first = np.zeros(len(codes), bool)
            first[ends[:-1][np.diff(ends) > 0]] = True
            heads, head_codes = np.unique(codes[first], return_inverse=True)
            codes = codes.astype(np.int64)
            codes[first] = len(words) + head_codes
            space, nothing = pa.scalar(" ", words.type), pa.scalar("", words.type)
            words = pa.concat_arrays([pc.binary_join_element_wise(space, words, nothing), words.take(pa.array(heads))])
        place = self._remembered(words, plain, " " if not spaced else "")
        flat, starts = gather(self.ids, self.offsets[:-1], np.diff(self.offsets), place[codes])
        return flat, starts[ends]

    def _remembered(self, words: pa.Array, plain: str, between: str) -> np.ndarray:
        """The place of each word among those remembered, after encoding and adding the new ones."""
        if len(self.words) > WORDS_REMEMBERED:
            self._forget()
        found = pc.index_in(words, value_set=self.words)
        new = found.is_null()
        fresh = words.filter(new)
        ids, offsets = self._distinct(fresh, plain, between)
        place = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        place[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(fresh))
        self.words = pa.concat_arrays([self.words, fresh])
        self.offsets = np.concatenate([self.offsets, len(self.ids) + offsets[1:]])
        self.ids = np.concatenate([self.ids, ids])
        return place

    def _forget(self) -> None:
        self.words, self.ids, self.offsets = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _distinct(self, words: pa.Array, plain: str, between: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word as if it stood alone. Plain words are encoded many at a time and told apart by their edges."""
        is_plain = pc.match_substring_regex(words, plain).to_numpy(zero_copy_only=False)
        together = words.filter(pa.array(is_plain)).to_pylist()
        joined = [between.join(together[i:i + WORDS_AT_ONCE]) for i in range(0, len(together), WORDS_AT_ONCE)]
        ids, _ = self._each(joined)
        edges = np.flatnonzero(self.edge[ids])
        if len(edges) != len(together):  # some word is not the single unit it looked like
            return self._each(words.to_pylist())
        bounds = np.concatenate([edges, [len(ids)]]) if between == "" else np.concatenate([[0], edges + 1])
        rest, rest_offsets = self._each(words.filter(pa.array(~is_plain)).to_pylist())
        order = np.argsort(np.concatenate([np.flatnonzero(is_plain), np.flatnonzero(~is_plain)]))
        lengths = np.concatenate([np.diff(bounds), np.diff(rest_offsets)])
        return gather(np.concatenate([ids, rest]), np.cumsum(lengths) - lengths, lengths, order)


def gather(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``ids[start:start + length]`` in a new order, one after the other, and their new offsets."""
    runs = lengths[order]
    offsets = np.zeros(len(order) + 1, np.int64)
    np.cumsum(runs, out=offsets[1:])
    at = np.repeat(starts[order] - offsets[:-1], runs)
    at += np.arange(offsets[-1])
    return ids[at], offsets
