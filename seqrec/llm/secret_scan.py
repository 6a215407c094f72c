"""Secrets in whole texts, also where they are encoded, by a worklist of decoded layers.

Every text is searched for assignments of secrets, access keys and long hexadecimal values.  Then each part of it that
looks encoded (URL escapes, Unicode escapes, base64, and compressed data inside them) is decoded and searched in the
same way, and so on until nothing new can be unwrapped.  The text around decoded parts is searched again with them in
place, as a secret and its name can be encoded apart.  A layer that was seen before is not opened again, so texts
that decode to themselves end.  Each character of a layer knows the part of the original text that it comes from, and
findings are reported there.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.llm.tables import corpus_table
from seqrec.llm.text import slices

#: Kinds of secrets in reporting order: pattern, and the group whose length is checked with its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: One of these is in every text, in lower case, that can have an assignment.
ASSIGN_HINTS = ("passw", "secret", "token", "api")

#: What an escaped part may hold beside its escapes.
_BESIDE = re.compile(r"[^\s\"'<>]*")
_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The next line of base64 that is wrapped.
_NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?=\s|[\"'<>]|$)")
#: Compressed parts are searched in chunks of about so many bytes, which end at white space and overlap.
CHUNK = 8 << 20
OVERLAP = 1 << 12


@dataclass
class Layer:
    """Text with the part of the original, from ``start[i]`` to ``end[i]``, that its character ``i`` comes from."""

    text: str
    start: np.ndarray
    end: np.ndarray
    depth: int
    #: Hashes of the encoded parts that were decoded in place on the way here.
    opened: frozenset[int] = field(default_factory=frozenset)


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets of one layer: kind and bounds."""
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign":
            low = text.lower()
            if not any(hint in low for hint in ASSIGN_HINTS):
                continue
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                yield kind, m.start(), m.end()


def unescape(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Bytes of a text without its URL and Unicode escapes, with the characters that each byte comes from."""
    out, start, end, at = [], [], [], 0

    def plain(a: int, b: int) -> None:
        data = text[a:b].encode("utf-8")
        place = a - 1 + np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        out.append(data)
        start.append(place)
        end.append(place + 1)

    for m in _ESCAPE.finditer(text):
        if at < m.start():
            plain(at, m.start())
        data = chr(int(m[2], 16)).encode("utf-8", "replace") if m[2] else bytes([int(m[1] or m[3], 16)])
        out.append(data)
        start.append(np.full(len(data), m.start()))
        end.append(np.full(len(data), m.end()))
        at = m.end()
    plain(at, len(text))
    return b"".join(out), np.concatenate(start), np.concatenate(end)


def escaped_parts(text: str) -> Iterator[tuple[int, int]]:
    """Bounds of the parts between blanks and quotes that hold an escape."""
    last = 0
    for m in _ESCAPE.finditer(text):
        if m.start() >= last:
            start = m.start()
            while start > last and _BESIDE.fullmatch(text, start - 1, start):
                start -= 1
            last = _BESIDE.match(text, m.end()).end()
            yield start, last


def unpack(data: bytes) -> Iterator[bytes]:
    """Decompressed gzip, zlib or bzip2 data in pieces, as far as it is whole; nothing for other data."""
    while data:
        if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2], "big") % 31 == 0:
            stream = zlib.decompressobj(47)
        elif data[:3] == b"BZh":
            stream = bz2.BZ2Decompressor()
        else:
            return
        try:
            while not stream.eof:
                piece = stream.decompress(data, CHUNK)
                data = getattr(stream, "unconsumed_tail", b"")
                if not piece:
                    break
                yield piece
        except (zlib.error, OSError, EOFError):
            return
        data = stream.unused_data


def last_space(data: bytes, end: int) -> int:
    """The place of the last white space before ``end``, or -1."""
    return max(data.rfind(c, 0, end) for c in (b" ", b"\n", b"\t", b"\r"))


def chunks(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Join pieces to chunks that cut no word, each starting somewhat before the end of the one before."""
    held, most = b"", CHUNK
    for piece in pieces:
        held += piece
        if len(held) <= most:
            continue
        end = last_space(held, len(held))
        if end > OVERLAP:
            yield held[:end]
            held = held[max(0, last_space(held, end - OVERLAP)) :]
        most = len(held) + CHUNK
    if held:
        yield held


def readable(data: bytes, whole: bool = True) -> str | None:
    """The text of the data; if they aren't ``whole``, they may end within a character."""
    try:
        return codecs.getincrementaldecoder("utf-8")().decode(data, whole)
    except UnicodeDecodeError:
        return None


#: Text, and the characters of the layer around it that its own come from.
Decoded = tuple[str, np.ndarray, np.ndarray]


def decoded(data: bytes, start: np.ndarray, end: np.ndarray) -> Iterator[Decoded]:
    """The text of decoded data, or the chunks of what they unpack to."""
    packed = False
    for chunk in chunks(unpack(data)):
        packed = True
        inner = readable(chunk, whole=False)
        if inner:
            yield inner, np.broadcast_to(start[0], len(inner)), np.broadcast_to(end[-1], len(inner))
    inner = None if packed else readable(data)
    if inner:
        # A character of several bytes comes from all that its bytes come from.
        first = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        yield inner, start[first], end[np.append(first[1:], len(data)) - 1]


def base64_part(text: str, lines: list[tuple[int, int]]) -> Iterator[Decoded]:
    """What the base64 in these lines of a layer decodes to."""
    body = "".join(text[a:b] for a, b in lines).rstrip("=")
    body = body[: len(body) - (len(body) % 4 == 1)]
    try:
        data = base64.b64decode(body.translate(_URL_SAFE) + "=" * (-len(body) % 4))
    except binascii.Error:
        return
    source = np.concatenate([np.arange(a, b) for a, b in lines])
    place = np.arange(len(data))
    yield from decoded(data, source[place * 8 // 6], source[np.minimum(-(-(place + 1) * 8 // 6), len(body)) - 1] + 1)


def wrapped_lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The line of base64 at these bounds and those that continue it: as long as the first, and a shorter one at last."""
    lines = [(start, end)]
    while lines[-1][1] - lines[-1][0] == end - start and (m := _NEXT_LINE.match(text, lines[-1][1])) and len(m[1]) <= end - start:
        lines.append(m.span(1))
    return lines


def encoded_parts(text: str) -> Iterator[tuple[bool, int, int, Iterator[Decoded]]]:
    """Every part of a layer that looks encoded: whether by escapes, its bounds, and what it decodes to."""
    if "%" in text or "\\" in text:
        for a, b in escaped_parts(text):
            data, start, end = unescape(text[a:b])
            yield True, a, b, decoded(data, start + a, end + a)
    last, single = 0, 0
    for m in _BASE64.finditer(text):
        if m.start() < last:
            continue
        lines = wrapped_lines(text, *m.span()) if m.start() >= single else []
        # A word on the next line may look like a last line, so the lines are tried without it too.
        for many in (lines, lines[:-1]):
            parts = base64_part(text, many) if len(many) > 1 else iter(())
            first = next(parts, None)
            if first:
                last = many[-1][1]
                yield False, m.start(), last, chain([first], parts)
                break
        else:
            single = lines[-1][1] if lines else single
            yield False, m.start(), m.end(), base64_part(text, [m.span()])


def in_place(text: str, parts: list[tuple[int, int, list[Decoded]]]) -> Decoded:
    """The text with decoded parts instead of the encoded ones."""
    out, at = [], 0
    for a, b, inner in [*parts, (len(text), len(text), [])]:
        out.append((text[at:a], np.arange(at, a), np.arange(at, a) + 1))
        for k, (piece, start, end) in enumerate(inner):
            if k:
                # What lies between the first and the last chunk doesn't touch the text around.
                out.append(("\n", start[:1], end[:1]))
            out.append((piece, start, np.append(end[:-1], b) if k == len(inner) - 1 else end))
        at = b
    texts, starts, ends = zip(*out)
    return "".join(texts), np.concatenate(starts), np.concatenate(ends)


_URL_SAFE = str.maketrans("-_", "+/")


def secrets_in(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, bounds in the original text and depth of the layer (0: the text itself) of all secrets.

    Findings of deeper layers that cover the same place as one of the same kind before are the same finding.
    """
    found: dict[tuple[str, int, int], int] = {(kind, a, b): 0 for kind, a, b in matches(text)}
    seen, work = {hash(text)}, deque([Layer(text, np.zeros(0), np.zeros(0), 0)])

    def search(outer: Layer, part: Decoded, opened: frozenset[int]) -> Layer | None:
        inner, start, end = part
        if hash(inner) in seen:
            return None
        seen.add(hash(inner))
        if outer.depth:
            start, end = outer.start[start], outer.end[end - 1]
        for kind, a, b in matches(inner):
            key = (kind, int(start[a]), int(end[b - 1]))
            found[key] = min(found.get(key, outer.depth + 1), outer.depth + 1)
        return Layer(inner, start, end, outer.depth + 1, opened)

    def unwrap(layer: Layer) -> None:
        put_back: dict[bool, list[tuple[int, int, list[Decoded]]]] = {True: [], False: []}
        for escaped, a, b, parts in encoded_parts(layer.text):
            edges: list[Decoded] = []
            for part in parts:
                inner = search(layer, part, layer.opened)
                if inner and edges:
                    unwrap(inner)  # Further chunks of compressed data don't wait, as there can be many.
                elif inner:
                    work.append(inner)
                edges = [*edges[:1], part]
            # A text that holds itself would grow forever if its parts were put back again.
            if edges and hash(layer.text[a:b]) not in layer.opened:
                put_back[escaped].append((a, b, edges))
        for parts in filter(None, put_back.values()):
            opened = layer.opened | {hash(layer.text[a:b]) for a, b, _ in parts}
            inner = search(layer, in_place(layer.text, parts), opened)
            if inner:
                work.append(inner)

    while work:
        unwrap(work.popleft())
    order = list(KINDS)
    return sorted(((*k, depth) for k, depth in found.items()), key=lambda x: (x[1], order.index(x[0]), x[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())])
    for batch in batches:
        for part in slices(batch, "text"):
            found = [[dict(zip(("kind", "start", "end", "depth"), x)) for x in secrets_in(t or "")] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.list_(kind))], ["id", "secrets"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``secrets`` for every row: kind, start, end (characters, end exclusive) and depth.

    They are sorted by start, then in the order of ``KINDS``.  Null and empty texts have none.  Repeated rows are
    scanned each; null ids stay null.  An empty table gives an empty result.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, secrets array<struct<kind: string, start: long, end: long, depth: int>>"
    return texts.mapInArrow(_scan, schema).withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the secrets in plain sight of each document, a digest of their places, and the places of all."""
    found = find_secrets(corpus_table(spark, sf_dir, "documents"))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: (s["depth"] == 0) & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
