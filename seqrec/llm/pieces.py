"""Encoding of whole texts to SentencePiece ids with every piece's place in the source text, and decoding.

A text is first normalised by the longest prefixes in the model's compiled character map, which records where each
normalised byte comes from (``seqrec.llm.normalizing``).  No piece of the model goes on after white space that follows
other characters, so the normalised text falls into segments that are encoded independently; each Python worker
remembers the segments it has met.  A piece's span is the source of its first byte up to that of the byte after it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seqrec.config import ship_package
from seqrec.llm.normalizing import SPACE, Normalizer, message_fields
from seqrec.llm.tables import corpus_table
from seqrec.llm.text import Runs, WordMemo, lists, prefix_hashes, slices, substring_hashes, text_buffer

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Texts of about this size are encoded at once; their places and ids take some hundred bytes for each byte of text.
SLICE_BYTES = 1 << 20
#: Added to a model, it turns the model's own normalisation off: no map, no space before the text, no trimming.
_PLAIN_TEXT = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceEncoder:
    """Ids and source spans of the pieces of texts, as the model's own library gives them.

    The model must encode unknown characters as bytes and have no user-defined pieces.
    """

    def __init__(self, model: bytes):
        self.normalize = Normalizer(b"".join(v for field, v in message_fields(model) if field == 3))
        self.processor = SentencePieceProcessor(model_proto=model)
        self.segments = SentencePieceProcessor(model_proto=model + _PLAIN_TEXT)
        numbers = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in numbers]
        kinds = [dict(message_fields(v)).get(3, 1) for field, v in message_fields(model) if field == 1]
        if 4 in kinds or 6 not in kinds:
            raise ValueError("The model needs byte pieces for unknown characters, and no user-defined pieces.")
        self.bytes = np.array([1 if kind == 6 else len(p.replace(MARK, " ").encode()) for p, kind in zip(pieces, kinds)])
        joined = [p for p, kind in zip(pieces, kinds) if kind == 1 and len(p) > 1]
        if any(MARK in p.lstrip(MARK) for p in joined):
            raise ValueError("The model has pieces that hold white space after other characters.")
        # Bytes that no longer piece holds, such as line ends, are segments of their own.
        self.alone = np.ones(256, bool)
        self.alone[list(set("".join(joined).encode()) | set(range(128, 256)) | {SPACE})] = False
        self.memo = WordMemo(self._learn, self._forget)

    def _forget(self) -> None:
        self.ids, self.start, self.length = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _learn(self, segments: list[bytes]) -> None:
        encoded = self.segments.encode([s.decode("utf-8") for s in segments], num_threads=1)
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(length) - length)
        self.length = np.append(self.length, length)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(length.sum())))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the source bytes ``[start, end)`` of each in its own text, and the number of each text's ids."""
        text = self.normalize(*text_buffer(column))
        data, rows = text.data, len(text.offsets) - 1
        cut = np.zeros(len(data) + 1, bool)
        cut[text.offsets] = True
        cut[1:-1] |= (data[1:] == SPACE) & (data[:-1] != SPACE)
        alone = self.alone[data]
        cut[:-1] |= alone
        cut[1:] |= alone
        start = np.flatnonzero(cut)
        start, end = start[:-1], start[1:]
        first = np.searchsorted(start, text.offsets)
        segment = self.memo.find(data, Runs(np.repeat(np.arange(rows), np.diff(first)), start, end, first), substring_hashes(prefix_hashes(data), start, end))
        length = self.length[segment]
        before = np.append(0, np.cumsum(length))
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.start[segment] - before[:-1], length)]
        counts = np.diff(before[first])
        # ``source`` has one entry more than bytes in each row.
        stop = np.cumsum(self.bytes[ids]) + np.repeat(np.arange(rows), counts)
        return ids, text.source[stop - self.bytes[ids]], text.source[stop], counts


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that each goes on with the segments of the last."""
    return PieceEncoder(model)


def _encode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model.value)
    for batch in batches:
        for rows in slices(batch, "text", SLICE_BYTES):
            ids, starts, ends, counts = encoder.encode(rows.column("text"))
            columns = [lists(pa.array(x.astype(np.int32)), counts) for x in (ids, starts, ends)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "ids", "starts", "ends"])


def _map_encoded(docs: DataFrame, model_file: str, id_column: str, text_column: str, function, schema: str) -> DataFrame:
    """Run a function of (text batches, model) over all rows' ids and texts."""
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(partial(function, model=model), schema)


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``ids``, ``starts`` and ``ends`` of every row: the pieces of its whole text and their source bytes.

    Begin and end ids are not among them.  Null and empty texts have empty lists.  Repeated rows and rows without an id
    stay as they are, an empty table gives no rows, and other columns are left out.
    """
    return _map_encoded(docs, model_file, id_column, text_column, _encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def _digest(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    processor = _encoder(model.value).processor
    begin, end = np.array([processor.bos_id()], "<u4"), np.array([processor.eos_id()], "<u4")
    for batch in _encode(batches, model):
        ids = batch.column("ids")
        flat, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        covered = np.append(0, np.cumsum(batch.column("ends").values.to_numpy().astype(np.int64) - batch.column("starts").values.to_numpy()))
        id_sums, text_sums = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            whole = np.concatenate([begin, flat[a:b], end])
            id_sums.append(hashlib.sha256(whole).hexdigest())
            text_sums.append(hashlib.sha256(processor.decode(whole.tolist()).encode("utf-8")).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64) + 2), pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string()), pa.array(np.diff(covered[offsets]))],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"],
        )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents between begin and end ids, decode them again, and return checksums of both.

    ``covered_bytes`` is the number of source bytes that the pieces' spans cover, all of them if nothing was trimmed.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    return _map_encoded(corpus_table(spark, data_dir, "documents"), model_file, "doc_id", "text", _digest, schema)
