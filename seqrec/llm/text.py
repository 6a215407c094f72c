"""Columnar text helpers: words, character codes and substring hashes of whole Arrow string columns.

Python tasks receive Arrow batches.  These helpers work on a batch's character buffer as one NumPy array, so no
per-word Python object is made.  Batches are cut into slices of about a million bytes first, which bounds the memory of
a task whatever the batch size; only a single text that is longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Odd multiplier of the polynomial hash modulo 2**64, and its inverse.
_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)
#: ASCII white space: space and the codes 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``substring_hashes`` reads any substring's hash from it."""
    up, _ = _power_tables(len(codes) + 1)
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=out[1:])
    return out


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings ``[start, end)``; equal substrings have equal hashes wherever they lie."""
    _, down = _power_tables(len(prefix))
    return mix64((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; a longer single text stays whole."""
    if batch.num_rows == 0:
        return
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offset in them; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, offsets, data = column.buffers()
    if n == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    where = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    if data is None or where[-1] == where[0]:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0]


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a string column as code points and each row's offset in them; null texts are empty."""
    data, offsets = text_buffer(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return codes, before[offsets]


@dataclass
class Runs:
    """Runs of characters (such as words) of all rows of a slice, in order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: First run of each row, and the number of runs at the end.
    offsets: np.ndarray


def find_runs(inside: np.ndarray, offsets: np.ndarray) -> Runs:
    """Maximal runs of true values that don't cross the rows' offsets."""
    n = len(inside)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    where = np.searchsorted(start, offsets)
    return Runs(np.repeat(np.arange(len(offsets) - 1), np.diff(where)), start, end, where)


def words(column: pa.Array) -> tuple[np.ndarray, Runs]:
    """Lower-case (A-Z only) bytes of a column and its words, the runs of anything but ASCII white space."""
    data, offsets = text_buffer(column)
    return _LOWER[data], find_runs(~SPACE[data], offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, Runs]:
    """A 64-bit hash of each lower-case word of a column, and the words' places."""
    data, runs = words(column)
    return substring_hashes(prefix_hashes(data), runs.start, runs.end), runs


#: Code points below this have their case and kind in tables; all others but general punctuation count as letters.
LATIN = 0x250
_LATIN_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(LATIN))], np.uint32)
_LETTER = np.array([chr(i).isalnum() for i in range(LATIN)])
_PUNCTUATION = (0x2000, 0x206F)


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Runs]:
    """Lower-case characters, each row's offset in them, and the runs of letters and digits."""
    codes, offsets = code_points(column)
    low = np.minimum(codes, LATIN - 1)
    inside = np.where(codes < LATIN, _LETTER[low], (codes < _PUNCTUATION[0]) | (codes > _PUNCTUATION[1]))
    return np.where(codes < LATIN, _LATIN_LOWER[low], codes), offsets, find_runs(inside, offsets)


class WordMemo:
    """Numbers words as they are learnt and remembers them in slots that their hashes name, until others take the slots.

    A Python worker keeps its memo from task to task.  It starts afresh after ``most`` words, which bounds its memory.
    """

    def __init__(self, learn: Callable[[list[bytes]], None], forget: Callable[[], None], first: int = 1, bits: int = 22, most: int = 3_000_000):
        self.learn, self.forget, self.first, self.bits, self.most = learn, forget, first, bits, most
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(1 << self.bits, np.uint64)
        self.numbers = np.zeros(1 << self.bits, np.int32)
        self.count = self.first
        self.forget()

    def find(self, data: np.ndarray, runs: Runs, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, after calling ``learn`` with those that aren't remembered."""
        if self.count > self.most:
            self.clear()
        slot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        number = self.numbers[slot]
        new = np.flatnonzero((self.hashes[slot] != hashes) | (number == 0))
        if len(new):
            distinct, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            at, raw = new[first], data.tobytes()
            self.learn([raw[a:b] for a, b in zip(runs.start[at].tolist(), runs.end[at].tolist())])
            number[new] = self.count + inverse
            self.hashes[slot[at]], self.numbers[slot[at]] = distinct, self.count + np.arange(len(at))
            self.count += len(at)
        return number


def as_long(x: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark's signed longs."""
    return pa.array(x.view(np.int64))


def lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and each row's length."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), values)
