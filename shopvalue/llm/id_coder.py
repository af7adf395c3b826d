"""Token ids compressed by adaptive context mixing and a range coder.

Four models predict each id: how often it followed the two ids before, how often it
followed the one before, how often it occurred at all, and an even chance for each of the
65,536 ids. They share the coding interval. How large the share of each is depends on how
much the block knows about the two contexts, and follows how often each model served best
so far. The encoder takes the model that codes an id in the fewest bits.

Ids are coded in blocks that start afresh, so any block can be read alone, and a checksum
guards each. A block is cut into lanes that run side by side, one id of each at a time,
which lets numpy do the work. All lanes of a block learn from each other: its models are
counted anew whenever its history has doubled. What decoding needs is computed in
integers, so every machine decodes the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

KINDS = 1 << 16  # of ids
BLOCK_IDS = 1 << 21
LANES = 4096
LANE_IDS = 512  # at least, where a block is too short for all lanes
PAIRS = 1 << 16  # contexts of two ids, hashed
KEY_BITS = 32  # context and id, 16 bits each
MODELS = 4
SHARES = 1024  # of the interval, for the models to divide
LEVEL = np.minimum(7, np.ceil(np.log2(np.arange(1, 129)))).astype(np.int64)  # of a context, by its count
STEPS_AT_ONCE = 8  # between which the shares of the models change
_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)
_SHARE_BITS = np.uint64(10)
_COUNT_BITS = 21  # hold a count of ids that a block has learnt
_COUNT = (1 << _COUNT_BITS) - 1


def _pair(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The context of the ids one and two places before."""
    return (one * 40503 + two * 1920704 >> 2) & (PAIRS - 1)


class _Order:
    """How often ids followed each context: a sorted list of keys, context and id.

    Equal keys form a run. The interval of a context is divided among its runs by length.
    """

    def __init__(self, contexts: int):
        self.keys = np.zeros(0, dtype=np.uint32)
        self.total = np.zeros(contexts, dtype=np.int64)

    def learn(self, context: np.ndarray, ids: np.ndarray) -> None:
        self.keys = np.sort(np.concatenate([self.keys, (context << 16 | ids).ravel().astype(np.uint32)]))
        self.total += np.bincount(context.ravel(), minlength=len(self.total))
        self.part = (1 / np.maximum(self.total, 1)).astype(np.float32)  # of a context, that one id makes
        self.first = np.cumsum(self.total) - self.total
        self.new_run = np.append(True, self.keys[1:] != self.keys[:-1])
        self.runs = np.append(np.flatnonzero(self.new_run), len(self.keys))

    def index(self) -> None:
        """Prepare ``find``."""
        at = self.runs[:-1]
        keys = self.keys[at]
        self.bits = min(KEY_BITS, max(18, len(at).bit_length() + 2))
        self.table = np.zeros(1 << self.bits, dtype=np.int64)
        spot, rest = self._spot(keys)
        length = np.diff(self.runs)
        held = rest << 2 * _COUNT_BITS | at - self.first[keys >> 16] << _COUNT_BITS | length
        # Of two runs that meet in one spot, one is missed: another model codes its ids.
        # So runs of several ids are written last.
        self.table[spot] = held
        several = np.flatnonzero(length > 1)
        self.table[spot[several]] = held[several]

    def _spot(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A place in the table, and what else it takes to tell a key from all others."""
        spread = keys * np.uint32(0x9E3779B1)  # an odd factor maps no two keys to one number
        return spread >> (KEY_BITS - self.bits), (spread & ((1 << (KEY_BITS - self.bits)) - 1)).astype(np.int64)

    def find(self, context: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the runs, packed into one number, and whether they exist."""
        spot, rest = self._spot((context << 16 | ids).astype(np.uint32))
        held = self.table[spot]
        return held, (held >> 2 * _COUNT_BITS == rest) & (held != 0)


class _Models:
    """What a block has taught so far: the orders, and how well each model served."""

    def __init__(self) -> None:
        self.orders = [_Order(1), _Order(KINDS), _Order(PAIRS)]
        self.served = np.ones((64, MODELS), dtype=np.int64)
        self.serve(np.zeros(0, dtype=np.int64))
        self._level()

    def _level(self) -> None:
        self.levels = [LEVEL[np.minimum(o.total, 127)] * step for o, step in zip(self.orders[1:], (MODELS, 8 * MODELS), strict=True)]

    def serve(self, served: np.ndarray) -> None:
        """Learn which models served in which state, and share the interval accordingly."""
        self.served += np.bincount(served.ravel(), minlength=64 * MODELS).reshape(64, MODELS)
        shares = 1 + self.served * (SHARES - MODELS) // self.served.sum(axis=1, keepdims=True)
        shares[:, 0] += SHARES - shares.sum(axis=1)
        self.shares = shares.ravel()
        self.chances = self.shares.astype(np.float32)
        self.starts = (np.cumsum(shares, axis=1) - shares).ravel()

    def learn(self, ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        """Add ids with those before them."""
        for order, context in zip(self.orders, (np.zeros_like(one), one, _pair(one, two)), strict=True):
            order.learn(context, ids)
        self._level()

    def state(self, one: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Where the shares of these contexts start in ``shares``."""
        return self.levels[0][one] + self.levels[1][pair]


def _refreshes(steps: int) -> Iterator[tuple[int, int]]:
    """The stretches of steps between which the models are counted anew."""
    start = 0
    while start < steps:
        stop = min(steps, start + max(1, start))
        yield start, stop
        start = stop


class _Interval:
    """The coding interval [low, low + size) of each lane."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.size = np.full(lanes, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)

    def narrow(self, unit: np.ndarray, start: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take ``share`` units from ``start`` on; returns the lanes that finish a 32-bit word, and it."""
        self.low += start * unit
        self.size = share * unit
        done = np.flatnonzero(self.size <= _LOW)
        low, size = self.low[done], self.size[done]
        # An interval across the border of a word is cut there, so that no carry can follow.
        across = (low ^ (low + size)) > _LOW
        size = np.where(across, (~low + np.uint64(1)) & _LOW, size)
        self.low[done], self.size[done] = low << _32, size << _32
        return done, low >> _32


def _shape(total: int) -> tuple[int, int]:
    """(steps, lanes) of a block of ``total`` ids."""
    lanes = min(LANES, max(1, total // LANE_IDS))
    return -(-total // lanes), lanes


def _route(models: _Models, ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each id: the state with the best model; start, length and whole of its run there."""
    pair = _pair(one, two)
    state = models.state(one, pair)
    best, chance = state.copy(), models.chances[state] / KINDS
    run, whole = ids << _COUNT_BITS | 1, np.full_like(ids, KINDS)
    for k, (order, context) in enumerate(zip(models.orders, (np.zeros_like(one), one, pair), strict=True), 1):
        if len(order.keys):
            found, there = order.find(context, ids)
            own = models.chances[state + k] * (found & _COUNT).astype(np.float32) * order.part[context]
            better = there & (own > chance)
            for kept, new in ((chance, own), (run, found), (best, state + k), (whole, order.total[context])):
                np.copyto(kept, new, where=better)
    return best, run >> _COUNT_BITS & _COUNT, run & _COUNT, whole


def encode_block(ids: np.ndarray) -> bytes:
    """A coded block of unsigned 16-bit ids: checksum, words of each lane, and the words."""
    steps, lanes = _shape(len(ids))
    table = np.zeros(steps * lanes, dtype=np.int64)
    table[: len(ids)] = ids
    before = np.zeros((steps + 2, lanes), dtype=np.int64)
    before[2:] = table.reshape(lanes, steps).T
    models, interval, words = _Models(), _Interval(lanes), []
    for begin, stop in _refreshes(steps):
        for some in range(begin, stop, STEPS_AT_ONCE):
            end = min(stop, some + STEPS_AT_ONCE)
            best, *run = _route(models, before[some + 2 : end + 2], before[some + 1 : end + 1], before[some:end])
            parts = [a.astype(np.uint64) for a in (models.starts[best], models.shares[best], *run)]
            for first, share, start, length, whole in zip(*parts, strict=True):
                words.append(interval.narrow(interval.size >> _SHARE_BITS, first, share))
                words.append(interval.narrow(interval.size // whole, start, length))
            models.serve(best)
        if stop < steps:
            models.learn(before[begin + 2 : stop + 2], before[begin + 1 : stop + 1], before[begin:stop])
            for order in models.orders:
                order.index()
    words += [(np.arange(lanes), interval.low >> _32), (np.arange(lanes), interval.low & _LOW)]
    lane, word = (np.concatenate(x) for x in zip(*words, strict=True))
    order = np.argsort(lane.astype(np.uint16), kind="stable")
    head = np.append(zlib.crc32(ids.astype("<u2")), np.bincount(lane)).astype("<u4")
    return head.tobytes() + word[order].astype("<u4").tobytes()


class _Slots:
    """All models' runs in one list, as decoding meets them."""

    def __init__(self, models: _Models):
        # The even chance comes first: one context, and a run for each id.
        even = np.arange(KINDS, dtype=np.int32)
        ids, starts, runs, at = [even], [even], [even], KINDS
        self.first, self.total = [np.zeros(1, dtype=np.int64)], [np.array([KINDS])]
        count = KINDS
        for order in models.orders:
            self.first.append((order.first if len(order.keys) else order.total) + at)
            self.total.append(np.maximum(order.total, 1))
            if len(order.keys):
                ids.append((order.keys[order.runs[:-1]] & (KINDS - 1)).astype(np.int32))
                starts.append((order.runs[:-1] + at).astype(np.int32))
                runs.append(np.cumsum(order.new_run, dtype=np.int32) + np.int32(count - 1))
                at, count = at + len(order.keys), count + len(order.runs) - 1
        self.ids, self.starts, self.runs = (np.concatenate(a) for a in (ids, [*starts, np.array([at], dtype=np.int32)], runs))
        self.first, self.total = np.concatenate(self.first), np.concatenate(self.total)


def decode_block(data: bytes, total: int) -> np.ndarray:
    """The ``total`` ids of a block; ``ValueError`` if it is damaged."""
    steps, lanes = _shape(total)
    words = np.frombuffer(data, dtype="<u4").astype(np.uint64)
    if len(words) < 1 + 3 * lanes or words[1 : lanes + 1].sum() != len(words) - 1 - lanes:
        raise ValueError("a block is damaged")
    at = 1 + lanes + np.cumsum(np.append(0, words[1:lanes])).astype(np.int64)
    words = np.append(words, np.zeros(2, dtype=np.uint64))
    code = words[at] << _32 | words[at + 1]
    at += 2
    before = np.zeros((steps + 2, lanes), dtype=np.int64)
    served = np.zeros((steps, lanes), dtype=np.int64)
    models, interval = _Models(), _Interval(lanes)

    def place(unit: np.ndarray, whole: int | np.ndarray) -> np.ndarray:
        # Rounding leaves a rest behind the last unit, which only a damaged block enters.
        return np.minimum(((code - interval.low) // unit).astype(np.int64), whole - 1)

    def narrow(unit: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        done, _ = interval.narrow(unit, start.astype(np.uint64), share.astype(np.uint64))
        code[done] = code[done] << _32 | words[np.minimum(at[done], len(words) - 1)]
        at[done] += 1

    context = np.zeros((MODELS, lanes), dtype=np.int64)
    context[1] = 1
    everyone = np.arange(lanes)
    for begin, stop in _refreshes(steps):
        slots = _Slots(models)
        for step in range(begin, stop):
            if (step - begin) % STEPS_AT_ONCE == 0:
                model_at = np.repeat(np.tile(np.arange(MODELS), 64), models.shares)
            two, one = before[step], before[step + 1]
            pair = _pair(one, two)
            state = models.state(one, pair)
            unit = interval.size >> _SHARE_BITS
            model = model_at[state * (SHARES // MODELS) + place(unit, SHARES)]
            best = state + model
            narrow(unit, models.starts[best], models.shares[best])
            context[2], context[3] = one + 2, pair + (2 + KINDS)
            own = context[model, everyone]
            first, whole = slots.first[own], slots.total[own]
            unit = interval.size // whole.astype(np.uint64)
            run = slots.runs[np.minimum(first + place(unit, whole), len(slots.runs) - 1)]
            start = slots.starts[run]
            narrow(unit, start - first, slots.starts[run + 1] - start)
            before[step + 2] = slots.ids[run]
            served[step] = best
            if (step + 1 - begin) % STEPS_AT_ONCE == 0 or step + 1 == stop:
                models.serve(served[step - (step - begin) % STEPS_AT_ONCE : step + 1])
        if stop < steps:
            models.learn(before[begin + 2 : stop + 2], before[begin + 1 : stop + 1], before[begin:stop])
    ids = before[2:].T.reshape(-1)[:total].astype(np.uint16)
    if zlib.crc32(ids.astype("<u2")) != words[0]:
        raise ValueError("a block is damaged")
    return ids


MAGIC = b"IDS3"


def pack_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A file: documents, their lengths, sizes of the blocks, and the blocks."""
    blocks = [encode_block(ids[n : n + BLOCK_IDS]) for n in range(0, len(ids), BLOCK_IDS)]
    head = [doc_ids.astype("<i8"), lengths.astype("<i8"), np.array([*map(len, blocks)], "<i8")]
    head = zlib.compress(b"".join(a.tobytes() for a in head))
    sizes = np.array([len(doc_ids), len(ids), len(head)], dtype="<i8").tobytes()
    return b"".join([MAGIC, sizes, head, *blocks])


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc_ids, lengths, ids) of a file; a damaged block raises ``ValueError``."""
    if data[:4] != MAGIC:
        raise ValueError("not a file of token ids")
    documents, total, size = np.frombuffer(data, "<i8", 3, 4).tolist()
    head = np.frombuffer(zlib.decompress(data[28 : 28 + size]), "<i8")
    doc_ids, lengths, sizes = np.split(head, [documents, 2 * documents])
    at, ids = 28 + size, [np.zeros(0, dtype=np.uint16)]
    for n, block in enumerate(sizes.tolist()):
        ids.append(decode_block(data[at : at + block], min(BLOCK_IDS, total - n * BLOCK_IDS)))
        at += block
    return doc_ids, lengths, np.concatenate(ids)
