"""Test that operator results are unchanged when every task that reads documents fails midway through its first attempt."""

import pytest

from fitloom.folders import new_output_path
from fitloom.llm.jaccard_join import jaccard_groups
from fitloom.llm.line_dedup import deduplicate_lines
from fitloom.llm.mixing import plan_mix, round_robin_curriculum
from fitloom.llm.queries import WORD_TOKENIZER
from fitloom.llm.suffix_dedup import build_index_in_batches, remove_duplicate_substrings
from fitloom.llm.token_shards import TextEncoder, audit_token_shards, write_token_shards
from fitloom.llm.word_cache import read_tokenizer
from tests.llm.corpora import as_multiset, documents, make_random_text, add_typos
from tests.test_failures import inject_first_attempt_failure


def mix(docs):
    return plan_mix(docs, round_robin_curriculum(), budget=0.5)


def repeats(docs):
    return remove_duplicate_substrings(docs, build_index_in_batches(docs, batches=3))


def shards(docs):
    output_dir = new_output_path(docs.sparkSession, "shards")
    write_token_shards(
        docs, output_dir, TextEncoder(read_tokenizer(WORD_TOKENIZER)), end_id=2
    )
    return audit_token_shards(docs.sparkSession, output_dir)


@pytest.mark.parametrize(
    "operator", [jaccard_groups, deduplicate_lines, mix, repeats, shards]
)
def test_task_retries_do_not_affect_results(spark, operator):
    docs = documents(
        spark,
        [
            (seed, add_typos(make_random_text(seed % 5, 200, 50), seed, seed % 3))
            for seed in range(40)
        ],
    )
    assert as_multiset(
        operator(inject_first_attempt_failure(docs)).collect()
    ) == as_multiset(operator(docs).collect())
