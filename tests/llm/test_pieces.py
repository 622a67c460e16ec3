"""Encoding and decoding against the sentencepiece library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from loglens.llm.jobs import document_pieces
from loglens.llm.pieces import PieceCodec, decode_ids, encode_texts, pieces_path

ODD = [
    None, "", " ", "  two  spaces ", "▁a mark ▁", "\n\nline\tend\r\n", "héllo 日本語 😀😀 é́", "<s> </s> <unk> <0x41>",
    "x" * 3000, "-" * 63 + " " + "=" * 64 + " " + "ab" * 33, " " * 90 + "x", "\0 zero", "a b　c", "long " * 9000,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces_path())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choice("aeinrst ▁\nTh日😀é,.") for _ in range(rng.randrange(90))) for _ in range(500)]


def test_texts_are_encoded_and_decoded_as_by_the_library(spark, library, texts):
    rows = [(i if i % 9 else None, text, [i], "clash") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, decoded string").repartition(3)
    got = sorted((r.doc_id or 0, r.ids, r.decoded) for r in decode_ids(encode_texts(documents)).collect())
    ids = [library.encode(text or "") for text in texts]
    assert got == sorted((i if i % 9 else 0, one, library.decode(one)) for i, one in enumerate(ids))


def test_heap_and_rows_merge_alike(texts):
    codec = PieceCodec(pieces_path())
    some = [text for text in texts if text and len(text) < 60]
    ids, sizes = codec.merged_rows(some)
    assert np.split(ids, np.cumsum(sizes)[:-1])[7].tolist() == codec.merged(some[7])
    assert ids.tolist() == [i for text in some for i in codec.merged(text)]


def test_any_ids_are_decoded_as_by_the_library(library):
    rng, codec = random.Random(6), PieceCodec(pieces_path())
    runs = [[rng.choice([rng.randrange(300), rng.randrange(32000)]) for _ in range(rng.randrange(12))] for _ in range(800)]
    offsets = np.cumsum([0, *map(len, runs)])
    assert codec.decode(np.array(sum(runs, []), np.int32), offsets) == [library.decode(run) for run in runs]


def test_a_difference_from_the_library_stops_encoding():
    codec = PieceCodec(pieces_path())
    codec._order = {piece: -rank for piece, rank in codec._order.items()}
    codec._ranks = codec._ranks.max() - codec._ranks
    with pytest.raises(ValueError, match="differently"):
        codec.encode(pa.array(["understanding everything"]))


def test_digests_of_stored_documents(spark, library, tmp_path):
    from hashlib import sha256

    spark.createDataFrame([(1, "Some words."), (2, None)], "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    digest = lambda text: sha256(text.encode()).hexdigest()
    ids = library.encode("Some words.")
    want = [(1, len(ids), digest(",".join(map(str, ids))), digest("Some words.")), (2, 0, digest(""), digest(""))]
    assert sorted(map(tuple, document_pieces(spark, str(tmp_path)).collect())) == want
