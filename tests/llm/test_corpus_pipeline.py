from collections import Counter

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fitloom.llm.queries import BYTE_TOKENIZER
from fitloom.llm.scratch import stored
from fitloom.llm.word_cache import read_tokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_text,
    add_typos,
)
from tests.support.compare import load


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100k")
    encoded = (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
        .orderBy("place")
        .toPandas()
    )
    raw = load(sample_dir, "documents")
    filtered, trimmed, deduped, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(table.columns) == list(raw.columns)
        for table in (filtered, trimmed, deduped, mixed)
    )
    assert (
        set(raw.doc_id)
        > set(filtered.doc_id)
        > set(trimmed.doc_id)
        >= set(deduped.doc_id)
        > set(mixed.doc_id)
    )
    assert (
        max(
            Counter(
                line for text in trimmed.text for line in text.split("\n") if line
            ).values()
        )
        == 1
    )
    assert (trimmed.n_chars == trimmed.text.str.len()).all()
    assert 1 < mixed.doc_id.value_counts().max() <= 3
    decoded = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER)).decode_batch(
        list(map(list, encoded.ids))
    )
    assert list(zip(encoded.doc_id, decoded)) == list(zip(mixed.doc_id, mixed.text))


@pytest.mark.parametrize("has_rows", [True, False], ids=["odd rows", "no rows"])
def test_stages_handle_edge_case_input_and_preserve_extra_columns(spark, has_rows):
    # The near-duplicate has different line breaks, so only the Jaccard join can detect it.
    duplicates = [
        (1, make_random_text(1, 300, 30)),
        (2, make_random_text(1, 300, 30)),
        (3, add_typos(make_random_text(1, 300, 7), 0, 2)),
    ]
    docs, ids_by_stage = (
        documents(spark, duplicates + make_edge_case_rows() if has_rows else []),
        [],
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, ""), name)
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    edge_case_ids = {9006, 9007, None}
    assert ids_by_stage[:3] == (
        [{1, 2, 3, *edge_case_ids}, {1, 3, *edge_case_ids}, {1, *edge_case_ids}]
        if has_rows
        else [set()] * 3
    )
    assert ids_by_stage[2] == ids_by_stage[3] == ids_by_stage[4]
