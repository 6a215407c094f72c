"""Token ids of whole documents as a Parquet table that can be read in parts.

Rows lie in ascending order of their id, so a reader that wants a range of documents skips row groups and pages by
their statistics (Parquet's page index, which the writer always adds).  The token list is a column of its own with
dictionary encoding, which packs an id of a vocabulary of 2**16 in at most two bytes; ids, places and lengths are
delta-encoded.  Reading only the columns about places never touches the tokens.

Each file part numbers its tokens from zero.  The parts' totals give where each part starts in the whole sequence, so
no step needs all documents in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seqrec.config import ship_package, work_path
from seqrec.llm.tables import corpus_table
from seqrec.llm.text import SPACE, WordMemo, find_runs, lists, prefix_hashes, slices, substring_hashes, text_buffer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Appended to each document.
END_ID = 1

WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


class WordEncoder:
    """Encodes texts word by word and remembers words' ids.

    This gives the ids of the whole text for a tokenizer that splits at white space and drops it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.memo = WordMemo(self._learn, self._forget)

    def _forget(self) -> None:
        # Number 0 is the end of a text.
        self.ids = np.array([END_ID], np.int32)
        self.start = np.array([0], np.int64)
        self.length = np.array([1], np.int64)

    def _learn(self, words: list[bytes]) -> None:
        plain = np.fromiter((w.isalpha() for w in words), bool, len(words))
        first, other = np.flatnonzero(plain), np.flatnonzero(~plain)
        ids, length = self._encode_joined([words[k].decode("utf-8") for k in first])
        more, more_length = self._encode_each([words[k].decode("utf-8") for k in other])
        lengths, start = np.concatenate([length, more_length]), np.empty(len(words), np.int64)
        order = np.concatenate([first, other])
        start[order] = len(self.ids) + np.cumsum(lengths) - lengths
        in_order = np.empty(len(words), np.int64)
        in_order[order] = lengths
        self.start, self.length = np.concatenate([self.start, start]), np.concatenate([self.length, in_order])
        self.ids = np.concatenate([self.ids, ids, more])

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.int32, int(length.sum())), length

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of ASCII letters, many at a time.  Each ends with a token that ends a word; if not, each is encoded alone."""
        lines = [" ".join(words[k : k + 500]) for k in range(0, len(words), 500)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)), np.int32)
        ends = np.flatnonzero(self.ends_word[ids])
        if len(ends) != len(words) or len(ends) and ends[-1] != len(ids) - 1:
            return self._encode_each(words)
        return ids, np.diff(ends, prepend=-1)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with the end id after each text, and the number of each text's ids."""
        data, offsets = text_buffer(column)
        runs = find_runs(~SPACE[data], offsets)
        hashes = substring_hashes(prefix_hashes(data), runs.start, runs.end)
        entry = np.insert(self.memo.find(data, runs, hashes), runs.offsets[1:], 0)
        length = self.length[entry]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.start[entry] - before[:-1], length)]
        return ids, np.diff(before[runs.offsets + np.arange(len(runs.offsets))])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that each goes on with the words of the last."""
    return WordEncoder(definition)


def _encode(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder, part, total = _encoder(definition.value), TaskContext.get().partitionId(), 0
    for batch in batches:
        for rows in slices(batch, "text"):
            ids, counts = encoder.encode(rows.column("text"))
            ends = total + np.cumsum(counts)
            total = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(len(counts), part, np.int32)), pa.array(ends - counts), pa.array(counts), lists(pa.array(ids), counts)],
                ["doc_id", "part", "part_start", "n_tokens", "input_ids"],
            )


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append the end id, and write the ids in ascending order of the document id.

    Null and empty texts have the end id alone.  Rows without an id come first.  Rows that repeat an id follow each
    other in the order of their texts.  An empty table gives a table without rows.  Other columns are not written.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "doc_id long, part int, part_start long, n_tokens long, input_ids array<int>"
    ordered.mapInArrow(partial(_encode, definition=definition), schema).write.options(**WRITER_OPTIONS).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``input_ids`` of a written table."""
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    # One short row for each part that was written, so a broadcast is small at any size of the table.
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "input_ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("input_ids")
        flat, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_table_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids, read them back, and return each document's place and checksum."""
    path = work_path(spark, "token-table")
    write_token_table(corpus_table(spark, sf_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_table(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
