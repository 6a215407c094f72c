"""Piece encoding against the tokenizer's own library, on texts that are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from seqrec.llm import pieces
from seqrec.llm.normalizing import Normalizer
from seqrec.llm.text import text_buffer

CHARACTERS = [*"ab \n\t▁éß漢字ｱ①ﬁ㍿가  é.\x00​　", "the ", "    ", "ing", "😀", "<s>", "</s>"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["".join(rng.choice(CHARACTERS) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    return ["", None, " ", "  ", "▁", " ▁ ", "a", *odd, "word " * 3000, "x" * 20_000]


def test_ids_and_spans_equal_the_library(model, texts):
    encoder = pieces.PieceEncoder(model)
    ids, starts, ends, counts = encoder.encode(pa.array(texts))
    at = np.append(0, np.cumsum(counts))
    for k, text in enumerate(texts):
        part, source = slice(at[k], at[k + 1]), (text or "").encode()
        want = encoder.processor.encode(text or "", return_type="proto").pieces
        assert ids[part].tolist() == [p.id for p in want], text
        assert [source[a:b].decode() for a, b in zip(starts[part], ends[part])] == [p.surface for p in want], text


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("trim", [True, False])
@pytest.mark.parametrize("prefix", [True, False])
def test_character_maps_equal_the_library(texts, rule, trim, prefix):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, remove_extra_whitespaces=trim, add_dummy_prefix=prefix, escape_whitespaces=True)
    got = Normalizer(library.serialized_normalizer_spec())(*text_buffer(pa.array(texts)))
    for k, text in enumerate(texts):
        a, b = got.offsets[k : k + 2]
        normal, places = library.normalize(text or "", with_offsets=True)
        assert got.data[a:b].tobytes().decode().replace(" ", "▁") == normal, text
        if normal:
            first = np.append((got.data[a:b] & 0xC0) != 0x80, True)
            source = (text or "").encode()
            assert [len(source[:i].decode()) for i in got.source[a + k : b + k + 1][first]] == places, text


def test_documents_are_encoded_and_decoded(spark, texts, scratch, model):
    rows = [(k, t, "x", [1]) for k, t in enumerate(texts)] + [(None, "no id", None, None), (3, "repeated id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, starts array<int>")
    docs.write.parquet(f"{scratch}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        want.append((doc_id, len(ids), *digests, len((text or "").encode())))
    got = [tuple(r) for r in pieces.document_pieces(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    encoded = pieces.encode_pieces(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    assert encoded.columns == ["doc_id", "ids", "starts", "ends"] and encoded.count() == 0
