import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitloom.frames import create_local_dataframe
from fitloom.llm import word_cache
from fitloom.llm.bpe import BytePairCodec, decode_documents, encode_documents
from fitloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fitloom.llm.word_cache import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support.compare import physical_plan


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_tokenizer(BYTE_TOKENIZER))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_encode_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(codec, library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids, False)
    ]


def test_edge_case_rows_round_trip(spark, codec, library):
    rows = [*make_edge_case_rows(), (1, "=" * 20_001 + " " * 5000 + "ab" * 9000)]
    encoded = encode_documents(documents(spark, rows), codec)
    assert as_multiset(encoded.collect()) == as_multiset(
        (doc_id, library.encode(text or "").ids) for doc_id, text in rows
    )
    decoded = decode_documents(encoded, codec).collect()
    assert as_multiset(decoded) == as_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).count()
        == 0
    )


def test_decode_skips_null_ids_and_codec_does_not_shuffle(spark, codec):
    encoded = create_local_dataframe(
        spark, [(1, None), (2, [64, None, -5])], "doc_id long, ids array<int>"
    )
    decoded = decode_documents(encoded, codec)
    assert as_multiset(decoded.collect()) == [(1, ""), (2, "a")]
    assert "Exchange" not in physical_plan(encode_documents(decoded, codec))


def test_word_cache_eviction_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 50)
    for text in (make_random_text(seed % 3, 40) for seed in range(7)):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_rejects_unsupported_tokenizers():
    dropout_config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    dropout_config["model"]["dropout"] = 0.1
    for tokenizer_json in (read_tokenizer(WORD_TOKENIZER), json.dumps(dropout_config)):
        with pytest.raises(ValueError, match="plain byte-level"):
            BytePairCodec(tokenizer_json)
