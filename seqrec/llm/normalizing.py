"""Text normalisation by a tokenizer model's compiled character map, with every output byte's place in the source.

The map is a double-array trie over byte strings, followed by the strings that replace them.  At each place the longest
entry that starts there is replaced; where none does, the character stays.  All places of a batch walk the trie at
once, one byte further each time, so only entries of several characters need any work in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE = 0x20


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a serialized protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield field, message[at : at + size]
            at += size


@dataclass
class Normalized:
    """Normalised bytes of all rows of a slice.  White space is a single space byte, also where the model marks it."""

    data: np.ndarray
    #: First byte of each row, and the number of bytes at the end.
    offsets: np.ndarray
    #: Place in its own row's source of each byte, and one more entry per row for the source's end.
    source: np.ndarray


class CharacterMap:
    """Longest-prefix replacement; an empty map replaces nothing."""

    def __init__(self, compiled: bytes = b""):
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled[4 : 4 + size], "<u4")
        self.strings = np.frombuffer(compiled[4 + size :], np.uint8)
        self.ends = np.flatnonzero(self.strings == 0)

    @staticmethod
    def _children(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the longest entry at each start that ends by its stop (0: none), and where its replacement begins."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if not len(self.trie):
            return length, value
        walking = np.flatnonzero(starts < stops)
        node = np.full(len(walking), self._children(self.trie[:1])[0], np.uint32)
        depth = 0
        while len(walking):
            byte = data[starts[walking] + depth].astype(np.uint32)
            node = node ^ byte
            unit = self.trie[np.minimum(node, len(self.trie) - 1)]
            found = (node < len(self.trie)) & (unit & np.uint32(0x800000FF) == byte)
            walking, node, unit = walking[found], node[found], unit[found]
            node = node ^ self._children(unit)
            depth += 1
            leaf = (unit & 0x100) != 0
            length[walking[leaf]] = depth
            value[walking[leaf]] = self.trie[node[leaf]] & 0x7FFFFFFF
            more = starts[walking] + depth < stops[walking]
            walking, node = walking[more], node[more]
        return length, value

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalised bytes, the place in ``data`` where each byte's source begins, and the rows' new offsets."""
        first = (data & 0xC0) != 0x80
        starts = np.flatnonzero(first)
        if not len(self.trie) or not len(starts):
            return data, np.maximum.accumulate(np.where(first, np.arange(len(data)), 0)), offsets
        sizes = np.diff(starts, append=len(data))
        length, value = self.longest(data, starts, offsets[np.searchsorted(offsets, starts, side="right")])
        kept = np.ones(len(starts), bool)
        after = 0
        for k in np.flatnonzero(length > sizes).tolist():
            # Entries of several characters take those that follow, unless they were taken themselves.
            if starts[k] >= after:
                after = int(starts[k] + length[k])
                kept[k + 1 : np.searchsorted(starts, after)] = False
        starts, sizes, length, value = starts[kept], sizes[kept], length[kept], value[kept]
        replaced = length > 0
        sizes[replaced] = self.ends[np.searchsorted(self.ends, value[replaced])] - value[replaced]
        before = np.cumsum(sizes) - sizes
        within = np.arange(int(sizes.sum())) - np.repeat(before, sizes)
        new = np.repeat(replaced, sizes)
        at = np.repeat(np.where(replaced, value, starts), sizes) + within
        out = np.empty(len(at), np.uint8)
        out[new], out[~new] = self.strings[at[new]], data[at[~new]]
        row_ends = np.append(before, len(out))[np.searchsorted(starts, offsets)]
        return out, np.repeat(starts, sizes), row_ends


class Normalizer:
    """The normalisation that a model's specification describes: its character map and its rules on white space."""

    def __init__(self, specification: bytes):
        fields = dict(message_fields(specification))
        self.map = CharacterMap(fields.get(2, b""))
        self.add_prefix = bool(fields.get(3, 1))
        self.trim = bool(fields.get(4, 1))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Normalized:
        """Normalise UTF-8 rows.  Empty rows, and with trimming those of white space alone, stay empty."""
        out, source, ends = self.map.apply(data, offsets)
        if self.trim and len(out):
            # Of several spaces the first stays, but for those before a row's first character.
            space, first = out == SPACE, np.zeros(len(out) + 1, bool)
            first[ends] = True
            out, source, ends = _select(~(space & (np.append(True, space[:-1]) | first[:-1])), out, source, ends)
        # The model's own mark for white space counts as white space from here on, as it does for the model.
        out, source, ends = _marks_to_spaces(out, source, ends)
        lengths = np.diff(offsets)
        stop = lengths.copy()
        if self.trim and len(out):
            filled = np.maximum.accumulate(np.where(out != SPACE, np.arange(1, len(out) + 1), 0))
            last = np.maximum(np.append(0, filled)[ends[1:]], ends[:-1])
            trimmed = np.flatnonzero(last < ends[1:])
            stop[trimmed] = source[last[trimmed]] - offsets[trimmed]
            keep = np.arange(len(out)) < np.repeat(last, np.diff(ends))
            out, source, ends = _select(keep, out, source, ends)
        row = np.repeat(np.arange(len(lengths)), np.diff(ends))
        source = source - offsets[row]
        if self.add_prefix:
            filled = np.flatnonzero(np.diff(ends) > 0)
            at = ends[filled]
            source = np.insert(source, at, source[at])
            out = np.insert(out, at, SPACE)
            grown = np.zeros(len(ends), np.int64)
            grown[filled + 1] = 1
            ends = ends + np.cumsum(grown)
        return Normalized(out, ends, np.insert(source, ends[1:], stop))


def _select(keep: np.ndarray, data: np.ndarray, source: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return data[keep], source[keep], np.append(0, np.cumsum(keep))[ends]


def _marks_to_spaces(data: np.ndarray, source: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace U+2581 by one space byte."""
    marks = np.flatnonzero(data[:-2] == 0xE2) if len(data) > 2 else np.zeros(0, np.int64)
    marks = marks[(data[marks + 1] == 0x96) & (data[marks + 2] == 0x81)]
    if not len(marks):
        return data, source, ends
    keep = np.ones(len(data), bool)
    keep[marks + 1] = keep[marks + 2] = False
    data = data.copy()
    data[marks] = SPACE
    return _select(keep, data, source, ends)
