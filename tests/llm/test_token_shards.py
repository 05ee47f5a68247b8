import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitloom.llm.plane_file import PlaneReader, PlaneWriter
from fitloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fitloom.llm.token_shards import (
    ShardLayout,
    TextEncoder,
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from fitloom.llm.word_cache import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_multiset,
    documents,
    id_order,
    make_edge_case_rows,
    make_random_text,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer(WORD_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "layout"),
    [
        (WORD_TOKENIZER, ShardLayout()),
        (BYTE_TOKENIZER, ShardLayout(333, plane_bits=1, shard_ids=900)),
    ],
)
def test_shards_contain_all_token_ids_ordered_by_doc_id(
    spark, tmp_path, configure, name, layout
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (seed * 7 % 61, make_random_text(seed, seed)) for seed in range(61)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "new tokens")
    text_encoder = TextEncoder(read_tokenizer(name), by_word=name == WORD_TOKENIZER)
    write_token_shards(documents(spark, rows), output_dir, text_encoder, 2, layout)
    (tmp_path / "new tokens" / "shards" / "000000-0000-lost.planes").write_bytes(
        b"left by a failed task"
    )

    actual = read_token_shards(spark, output_dir).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2]) for doc_id, text in rows
    ]
    assert as_multiset((row.doc_id, row.ids) for row in actual) == as_multiset(expected)
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(len(row.ids) for row in actual)]
    )[:-1].tolist()
    assert read_manifest(spark, output_dir).count() > 4


def test_empty_table_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path, encoder
):
    output_dir = str(tmp_path / "tokens")
    write_token_shards(documents(spark, []), output_dir, encoder, 2)
    assert read_token_shards(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), output_dir, encoder, 2)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_plane_file_supports_range_reads_and_compresses_small_ids(tmp_path, plane_bits):
    ids = (
        [0] * 5000
        + np.random.default_rng(0).integers(0, 16, 40_000).tolist()
        + [2**31 - 1]
    )
    path = tmp_path / "ids.planes"
    writer = PlaneWriter(str(path), 4096, plane_bits)
    writer.append(pa.array([1, 2]), pa.array([ids[:7], ids[7:]], pa.list_(pa.int32())))
    writer.close()
    with PlaneReader(str(path)) as reader:
        for start, stop in [
            (0, 0),
            (0, 1),
            (4095, 4097),
            (8192, 12_288),
            (3, len(ids)),
        ]:
            assert reader.read(start, stop).tolist() == ids[start:stop]
    assert path.stat().st_size < 0.6 * len(ids)

    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(str(path))
