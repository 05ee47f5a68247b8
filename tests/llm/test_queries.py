"""Validate the queries on the sample tables against reference SQL, the tokenizers library and the labels."""

import hashlib
import zlib
from importlib.resources import files

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitloom.llm import queries
from fitloom.llm.word_cache import read_tokenizer
from tests.llm.corpora import as_multiset, split_words
from tests.llm.test_quality import BASE_COLUMNS, compute_base_metrics
from tests.support.compare import assert_same_rows, load, run_sql


@pytest.fixture(scope="module")
def docs(sample_dir):
    return load(sample_dir, "documents").sort_values("doc_id", ignore_index=True)


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_str(read_tokenizer(tokenizer_name)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.repeated_passages]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    sql = (files("fitloom.llm") / f"{query.__name__}.sql").read_text(encoding="utf-8")
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, sql))


def test_token_shard_audit_matches_reference_tokenizer(spark, sample_dir, docs):
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER, docs.text)
    ]
    offsets = np.cumsum([0, *map(len, token_ids)]).tolist()
    expected = zip(
        docs.doc_id, offsets, map(len, token_ids), map(zlib.crc32, token_ids)
    )
    assert as_multiset(
        queries.token_shard_audit(spark, sample_dir).collect()
    ) == as_multiset(expected)


def test_bpe_round_trip_digests_match_reference_ids_and_source_texts(
    spark, sample_dir, docs
):
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            docs.doc_id,
            docs.text,
            reference_token_ids(queries.BYTE_TOKENIZER, docs.text),
        )
    ]
    assert as_multiset(
        queries.bpe_round_trip(spark, sample_dir).collect()
    ) == as_multiset(expected)


def test_curriculum_mix_allocates_full_word_budget(spark, sample_dir, docs):
    mix = queries.curriculum_mix(spark, sample_dir).toPandas()
    assert mix.first_position.dropna().is_monotonic_increasing
    mix = docs.merge(mix, on="doc_id")
    assert mix["size"].tolist() == [len(split_words(text)) for text in docs.text]
    source_stats = mix.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2
    ).all()


def test_quality_verdicts_match_labels(spark, sample_dir, docs):
    verdicts = docs.merge(
        queries.quality_verdicts(spark, sample_dir).toPandas(), on="doc_id"
    )
    assert list(verdicts[BASE_COLUMNS].itertuples(index=False)) == [
        compute_base_metrics(text) for text in docs.text
    ]
    labelled_verdicts = verdicts[~verdicts.base_failed].merge(
        load(sample_dir, "labels"), on="doc_id"
    )
    pass_rates = labelled_verdicts.groupby("quality").kept.mean()
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_predicts_language_of_holdout_documents(spark, sample_dir, docs):
    predictions = docs.merge(
        queries.predicted_languages(spark, sample_dir).toPandas(), on="doc_id"
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
