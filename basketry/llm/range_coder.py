"""Context-mixing range coder for token ids, run over many blocks at once.

A block codes each id as one of three events: the id that followed the last
two ids before (order 2), the id that followed the last one (order 1), or
another id, given by its frequency in all blocks coded together (order 0).
Event counts under contexts of order 0, 1 and 2 are added up, higher orders
weighing more, and their sum sets the event's share of the coder's range. The
id frequencies stand in front of the first block; beside them, every block
starts from an empty model. So NumPy can step through one id of every block at
a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 1024
MAX_ID = (1 << 16) - 1
_SLOTS = 1024
_CONTEXTS = 16
_LEAST = np.uint64(1 << 32)
_WORD = np.uint64(16)
_TOP = np.uint64(48)
_ONE = np.uint64(1)
# The counts of the three events share one integer; a block is too short for a count to reach the next field.
_FIELD = np.uint64(20)
_COUNT = np.uint64((1 << 20) - 1)
_EVENTS = np.array([1, 1 << 20, 1 << 40], dtype=np.uint64)


class _Frequencies:
    """How often each id occurs, scaled to a total of a power of two."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids, self.counts = ids, counts
        n = int(counts.sum())
        self.bits = max(n - 1, 0).bit_length()
        shares = (counts.astype(np.int64) << self.bits) // max(n, 1)
        if n:
            shares[shares.argmax()] += (1 << self.bits) - shares.sum()
        self.shares = np.zeros(MAX_ID + 1, dtype=np.uint64)
        self.shares[ids] = shares
        self.starts = self.shares.cumsum(dtype=np.uint64) - self.shares

    @classmethod
    def of(cls, table: np.ndarray, n: int) -> _Frequencies:
        """Of the ``n`` ids in a table that is filled up with zeros."""
        counts = np.bincount(table.ravel(), minlength=1)
        counts[0] -= table.size - n
        ids = np.flatnonzero(counts)
        return cls(ids, counts[ids])

    def pack(self) -> bytes:
        columns = np.diff(self.ids, prepend=0).astype("<u2").tobytes() + self.counts.astype("<u4").tobytes()
        packed = zlib.compress(columns)
        return len(packed).to_bytes(4, "little") + packed

    @classmethod
    def unpack(cls, coded: bytes) -> tuple[_Frequencies, bytes]:
        """The frequencies in front of a block, and the block."""
        end = 4 + int.from_bytes(coded[:4], "little")
        try:
            columns = zlib.decompress(coded[4:end])
        except zlib.error as error:
            raise ValueError("the id frequencies are damaged") from error
        n = len(columns) // 6
        ids = np.frombuffer(columns, dtype="<u2", count=n).cumsum(dtype=np.int64)
        return cls(ids, np.frombuffer(columns, dtype="<u4", offset=2 * n)), coded[end:]

    def range(self, ids: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and share of each id; all of the total where the event has already told the id."""
        start, share = self.starts.take(ids), self.shares.take(ids)
        told = (~other).nonzero()[0]
        start[told], share[told] = 0, 1 << self.bits
        return start, share

    def by_position(self) -> np.ndarray:
        """The id at each position of the total."""
        return np.repeat(self.ids.astype(np.uint16), self.shares[self.ids].astype(np.int64))


class _Model:
    """Predictions of ``lanes`` blocks, each row on its own."""

    def __init__(self, lanes: int):
        row = np.arange(lanes)
        self.slots, self.contexts = row * _SLOTS, row * _CONTEXTS
        self.last = np.zeros(lanes, dtype=np.int64)
        self.before = np.zeros(lanes, dtype=np.int64)
        self.after_two = np.zeros(lanes * _SLOTS, dtype=np.uint16)
        self.after_one = np.zeros(lanes * _SLOTS, dtype=np.uint16)
        self.counts = np.full(lanes, _EVENTS.sum(), dtype=np.uint64)
        self.counts_one = np.zeros(lanes * _CONTEXTS, dtype=np.uint64)
        self.counts_two = np.zeros(lanes * _CONTEXTS, dtype=np.uint64)

    def predict(self, active: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Predicted ids of order 2 and 1, and where the three events end, of the first ``active`` blocks."""
        last, slots, contexts = self.last[:active], self.slots[:active], self.contexts[:active]
        one = last * 40_503
        two = one + self.before[:active] * 30_103
        self.one = slots + ((one >> 4) & (_SLOTS - 1))
        self.two = slots + ((two >> 4) & (_SLOTS - 1))
        self.context_one = contexts + (last & (_CONTEXTS - 1))
        self.context_two = contexts + ((two >> 8) & (_CONTEXTS - 1))
        self.seen_one, self.seen_two = self.counts_one.take(self.context_one), self.counts_two.take(self.context_two)
        counts = self.counts[:active] + (self.seen_one << _ONE) + (self.seen_two << np.uint64(2))
        first = counts & _COUNT
        second = first + ((counts >> _FIELD) & _COUNT)
        return self.after_two.take(self.two), self.after_one.take(self.one), first, second, second + (counts >> (_FIELD + _FIELD))

    def learn(self, ids: np.ndarray, events: np.ndarray) -> None:
        active, seen = len(ids), _EVENTS.take(events)
        self.counts[:active] += seen
        self.counts_one[self.context_one] = self.seen_one + seen
        self.counts_two[self.context_two] = self.seen_two + seen
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.before[:active] = self.last[:active]
        self.last[:active] = ids


class _Range:
    """The coder's interval of each block."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.size = np.full(lanes, np.iinfo(np.uint64).max, dtype=np.uint64)

    def narrow(self, unit: np.ndarray, start: np.ndarray, share: np.ndarray, active: int) -> Iterator[tuple]:
        """Keep ``share`` units from ``start`` on; yields blocks whose top word is settled, and that word, until none is.

        An interval that straddles two top words keeps its larger side.
        """
        low, size = self.low[:active], self.size[:active]
        low += unit * start
        np.multiply(unit, share, out=size)
        settled = (size < _LEAST).nonzero()[0]
        while len(settled):
            a, b = low.take(settled), size.take(settled)
            end = a + (b - _ONE)
            border = (end >> _TOP) << _TOP
            across = (border > a).nonzero()[0]
            if len(across):
                left, right = border[across] - a[across], end[across] - border[across] + _ONE
                a[across] = np.where(right > left, border[across], a[across])
                b[across] = np.maximum(left, right)
            yield settled, a >> _TOP
            b <<= _WORD
            low[settled], size[settled] = a << _WORD, b
            settled = settled[b < _LEAST]


def _event_range(first: np.ndarray, second: np.ndarray, end: np.ndarray, not_two: np.ndarray,
                other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and share of each block's event, given where the three events end; most are of order 0."""
    start, share = second.copy(), end - second
    hits = (~other).nonzero()[0]
    missed = not_two[hits]
    start[hits] = first[hits] * missed
    share[hits] = np.where(missed, second[hits] - first[hits], first[hits])
    return start, share


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of at most ``BLOCK_IDS`` ids below 65,536; blocks must not grow in length."""
    lengths = np.array([len(block) for block in blocks])
    if (np.diff(lengths) > 0).any() or lengths.max(initial=0) > BLOCK_IDS:
        raise ValueError("blocks must be sorted by falling length and within the block size")
    if not blocks:
        return []
    lanes, steps = len(blocks), int(lengths.max())
    table = np.zeros((lanes, steps), dtype=np.int64)
    for lane, block in enumerate(blocks):
        table[lane, :len(block)] = block
    if table.max(initial=0) > MAX_ID:
        raise ValueError("ids must be below 65,536")
    frequencies = _Frequencies.of(table, int(lengths.sum()))
    table = np.ascontiguousarray(table.T)
    bits = np.uint64(frequencies.bits)
    model, coder = _Model(lanes), _Range(lanes)
    width = 3 * steps + 2
    words = np.zeros(lanes * width, dtype="<u2")
    at = np.arange(lanes) * width

    def narrow(unit: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        for settled, top in coder.narrow(unit, start, share, len(unit)):
            place = at.take(settled)
            words[place] = top
            at[settled] = place + 1

    for step, active in enumerate(np.searchsorted(-lengths, -np.arange(steps)).tolist()):
        ids = table[step, :active]
        two, one, first, second, end = model.predict(active)
        not_two = two != ids
        other = not_two & (one != ids)
        events = not_two.astype(np.int64) + other
        start, share = _event_range(first, second, end, not_two, other)
        narrow(coder.size[:active] // end, start, share)
        narrow(coder.size[:active] >> bits, *frequencies.range(ids, other))
        model.learn(ids, events)
    final = (coder.low + (coder.size - _ONE)) >> np.uint64(32)
    words[at] = final >> _WORD
    words[at + 1] = final & np.uint64(0xFFFF)
    coded = [words[lane * width:end + 2].tobytes() for lane, end in enumerate(at.tolist())]
    return [frequencies.pack() + coded[0], *coded[1:]]


def decode_blocks(coded: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """The ids of all blocks coded by one call of :func:`encode_blocks`, given each block's length."""
    if not coded:
        return []
    frequencies, first_block = _Frequencies.unpack(coded[0])
    coded = [first_block, *coded[1:]]
    by_position = frequencies.by_position()
    bits, total = np.uint64(frequencies.bits), np.uint64(1 << frequencies.bits)
    sizes = np.array(lengths)
    lanes, steps = len(coded), int(sizes.max())
    width = max(map(len, coded)) // 2 + 3 * steps + 6
    words = np.zeros(lanes * width, dtype=np.uint16)
    for lane, block in enumerate(coded):
        words[lane * width:lane * width + len(block) // 2] = np.frombuffer(block, dtype="<u2")
    at = np.arange(lanes) * width
    code = np.zeros(lanes, dtype=np.uint64)
    for _ in range(4):
        code = (code << _WORD) | words[at]
        at += 1
    model, coder = _Model(lanes), _Range(lanes)
    table = np.zeros((steps, lanes), dtype=np.int64)

    def narrow(unit: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        for settled, _ in coder.narrow(unit, start, share, len(unit)):
            place = at.take(settled)
            code[settled] = (code.take(settled) << _WORD) | words.take(place)
            at[settled] = place + 1

    for step, active in enumerate(np.searchsorted(-sizes, -np.arange(steps)).tolist()):
        two, one, first, second, end = model.predict(active)
        unit = coder.size[:active] // end
        value = np.minimum((code[:active] - coder.low[:active]) // unit, end - _ONE)
        not_two, other = value >= first, value >= second
        narrow(unit, *_event_range(first, second, end, not_two, other))
        unit = coder.size[:active] >> bits
        value = np.minimum((code[:active] - coder.low[:active]) // unit, total - _ONE)
        ids = by_position.take(value.view(np.int64))
        hits = (~other).nonzero()[0]
        ids[hits] = np.where(not_two[hits], one[hits], two[hits])
        narrow(unit, *frequencies.range(ids, other))
        table[step, :active] = ids
        model.learn(ids, not_two.astype(np.int64) + other)
    table = np.ascontiguousarray(table.T)
    return [table[lane, :n] for lane, n in enumerate(lengths)]
