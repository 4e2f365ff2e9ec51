"""An adaptive range coder for token ids that codes many blocks side by side.

Each block starts from nothing and can be decoded alone. Within a block, the ids seen
after the last two ids, and after the last id, are predictions of order 2 and 1. Their
weights are learnt from how often predictions of the same standing came true. What they
leave is shared out by order 0: the frequencies of the ids' upper bytes so far, with
lower bytes equally likely. An id is one step of an arithmetic coder over this mixture.

Every step works on one id of each block as an array operation, so that decoding,
which cannot look ahead within a block, is as fast as encoding.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 2048
LANES = 4096
SLOTS = 2048
RENEW = 32
ONE = 4096  # a probability of 1 in the mixture
TOP, LOW_LIMIT = np.uint64(1 << 48), np.uint64(1 << 40)
U16, U32, U48 = np.uint64(16), np.uint64(32), np.uint64(48)


class Mixture:
    """What a coder and its decoder both know about the next id of each block."""

    def __init__(self, lanes: int):
        self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # Per order and context: the id that followed last, times 4, plus how often it came true (up to 3).
        self.seen = np.zeros(2 * lanes * SLOTS, np.uint32)
        self.weights = np.tile(np.array([40, 700, 1800, 2900]), 2 * lanes)
        self.rows = np.arange(2 * lanes).reshape(2, lanes)  # order 2, then order 1
        self._place()
        self.counts = np.ones((lanes, 256), np.int64)
        self.step = 0
        self._renew()

    def _place(self) -> None:
        self.lane = self.rows[0]
        self.contexts, self.standings = self.rows * SLOTS, self.rows * 4

    def _renew(self) -> None:
        """Turns the counts of upper bytes into frequencies that add up to ``ONE``."""
        shares = 1 + self.counts * (ONE - 256) // self.counts.sum(axis=1, keepdims=True)
        shares[:, 0] += ONE - shares.sum(axis=1)
        self.starts = np.zeros((len(shares), 257), np.int64)
        np.cumsum(shares, axis=1, out=self.starts[:, 1:])
        self.upper = np.repeat(np.tile(np.arange(256, dtype=np.uint8), len(shares)), shares.reshape(-1))
        self.starts = self.starts.reshape(-1)

    def keep(self, lanes: int) -> None:
        """Goes on with the first ``lanes`` blocks only; the others have ended."""
        if lanes < len(self.lane):
            self.rows, self.last = self.rows[:, :lanes], tuple(ids[:lanes] for ids in self.last)
            self._place()

    def predict(self) -> None:
        """Sets the predicted ids and the shares of order 2 and 1."""
        one, two = self.last
        self.places = self.contexts.copy()
        self.places[0] += (two * 40503 ^ one * 30011) >> 3 & SLOTS - 1
        self.places[1] += one * 40503 >> 4 & SLOTS - 1
        entries = self.seen.take(self.places).astype(np.int64)
        self.guesses, self.standing = entries >> 2, entries & 3
        self.slots = self.standings + self.standing
        self.weight = self.weights.take(self.slots)
        first = self.weight[0]
        second = ((ONE - first) * self.weight[1] >> 12) * (self.guesses[0] != self.guesses[1])
        self.shares = first, second
        self.rest = ONE - first - second

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id lies in the mixture, as start and width out of 2 ** 32."""
        at = self.lane * 257 + (ids >> 8)
        start = self.starts.take(at)
        width = self.starts.take(at + 1) - start
        first, second = self.shares
        begin = (first + second << 20) + self.rest * ((start << 8) + width * (ids & 255))
        hit2, hit1 = ids == self.guesses[0], (ids == self.guesses[1]) & (second > 0)
        begin = np.where(hit2, 0, np.where(hit1, first << 20, begin))
        return begin, np.where(hit2, first << 20, np.where(hit1, second << 20, self.rest * width))

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id whose interval holds each point."""
        first, second = self.shares
        inner = np.maximum(point - (first + second << 20), 0) // self.rest
        upper = self.upper.take(self.lane * ONE + (inner >> 8)).astype(np.int64)
        at = self.lane * 257 + upper
        start = self.starts.take(at)
        literal = (upper << 8) + (inner - (start << 8)) // (self.starts.take(at + 1) - start)
        mark = point >> 20
        return np.where(mark < first, self.guesses[0], np.where(mark < first + second, self.guesses[1], literal))

    def learn(self, ids: np.ndarray) -> None:
        came_true = ids == self.guesses
        self.weights[self.slots] = self.weight + ((np.where(came_true, ONE - 128, 16) - self.weight) >> 5)
        self.seen[self.places] = ((ids << 2) + came_true * np.minimum(self.standing + 1, 3)).astype(np.uint32)
        self.counts.reshape(-1)[(self.lane << 8) + (ids >> 8)] += 32
        self.last = ids, self.last[0]
        self.step += 1
        if self.step >= RENEW and self.step & self.step - 1 == 0:  # at each doubling
            self._renew()


def _narrowed(low: np.ndarray, span: np.ndarray, begin: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = span >> U32
    return low + unit * begin.view(np.uint64), unit * width.view(np.uint64)


def _settled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Blocks whose upper 16 bits are settled, or must be because little of the span is left."""
    return np.flatnonzero(((low ^ (low + span)) < TOP) | (span < LOW_LIMIT))


def _shifted(low: np.ndarray, span: np.ndarray, at: np.ndarray) -> None:
    """Drops the upper 16 bits; a span across their border first shrinks to this side of it."""
    own, left = low[at], span[at]
    left = np.where((own ^ (own + left)) < TOP, left, -own & (LOW_LIMIT - np.uint64(1)))
    low[at], span[at] = own << U16, left << U16


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """The code of each block of ids below 65,536."""
    if len(blocks) > LANES:
        return [code for k in range(0, len(blocks), LANES) for code in encode(blocks[k:k + LANES])]
    order = np.argsort([-len(b) for b in blocks], kind="stable")
    sizes = np.array([len(blocks[i]) for i in order])
    table = np.zeros((int(sizes.max(initial=0)), len(blocks)), np.int64)
    for lane, i in enumerate(order):
        table[:len(blocks[i]), lane] = blocks[i]
    if table.size and table.max() > 65535:
        raise ValueError("ids must be below 65536")
    mixture = Mixture(len(blocks))
    low, span = np.zeros(len(blocks), np.uint64), np.full(len(blocks), np.uint64(2**64 - 1))
    out, ends = np.zeros((len(blocks), 3 * len(table) + 8), ">u2"), np.zeros(len(blocks), np.int64)
    for step, row in enumerate(table):
        active = int(np.searchsorted(-sizes, -step))
        mixture.keep(active)
        mixture.predict()
        ids, at_low, at_span = row[:active], low[:active], span[:active]
        at_low[:], at_span[:] = _narrowed(at_low, at_span, *mixture.interval(ids))
        while len(at := _settled(at_low, at_span)):
            out[at, ends[at]] = at_low[at] >> U48
            ends[at] += 1
            _shifted(at_low, at_span, at)
        mixture.learn(ids)
    for _ in range(4):  # the rest of the code
        out[np.arange(len(blocks)), ends] = low >> U48
        ends, low = ends + 1, low << U16
    codes = [b""] * len(blocks)
    for lane, i in enumerate(order):
        codes[i] = out[lane, :ends[lane]].tobytes()
    return codes


def decode(codes: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of each block, given their codes and numbers of ids."""
    if len(codes) > LANES:
        return [ids for k in range(0, len(codes), LANES) for ids in decode(codes[k:k + LANES], sizes[k:k + LANES])]
    order = np.argsort([-n for n in sizes], kind="stable")
    sorted_sizes = np.array([sizes[i] for i in order])
    words = np.zeros((len(codes), max(map(len, codes), default=0) // 2 + 8), np.uint64)
    for lane, i in enumerate(order):
        words[lane, :len(codes[i]) // 2] = np.frombuffer(codes[i], ">u2")
    mixture = Mixture(len(codes))
    low, span = np.zeros(len(codes), np.uint64), np.full(len(codes), np.uint64(2**64 - 1))
    code, ends = np.zeros(len(codes), np.uint64), np.full(len(codes), 4)
    for k in range(4):
        code = code << U16 | words[:, k]
    table = np.zeros((int(sorted_sizes.max(initial=0)), len(codes)), np.int64)
    for step, row in enumerate(table):
        active = int(np.searchsorted(-sorted_sizes, -step))
        mixture.keep(active)
        mixture.predict()
        at_low, at_span, at_code = low[:active], span[:active], code[:active]
        point = np.minimum((at_code - at_low) // (at_span >> U32), np.uint64(2**32 - 1)).astype(np.int64)
        ids = mixture.find(point)
        at_low[:], at_span[:] = _narrowed(at_low, at_span, *mixture.interval(ids))
        while len(at := _settled(at_low, at_span)):
            at_code[at] = at_code[at] << U16 | words[at, ends[at]]
            ends[at] += 1
            _shifted(at_low, at_span, at)
        row[:active] = ids
        mixture.learn(ids)
    found = [np.zeros(0, np.uint32)] * len(codes)
    for lane, i in enumerate(order):
        found[i] = table[:sizes[i], lane].astype(np.uint32)
    return found
