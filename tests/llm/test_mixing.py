from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.frames import create_local_dataframe
from fitloom.llm.mixing import (
    plan_mix,
    round_robin_curriculum,
    schedule_quantile,
    build_training_order,
)
from tests.llm.corpora import (
    as_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support.compare import physical_plan

SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes: Counter) -> dict:
    weights = {
        source: 1 + rank % 3
        for rank, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes
            if source not in capped and scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


def test_sources_reach_capped_targets_regardless_of_partitioning(spark, configure):
    doc_counts = {
        "web": 900,
        "Books": 60,
        "": 3,
        "é": 200,
        "￮": 1,
        "😀": 150,
        "wiki": 20,
    }
    rows = [
        (seed, make_random_text(seed, 10 + seed % 90), source)
        for source, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [(doc_id, text, None) for doc_id, text in make_edge_case_rows()] + [
        (1, "", "wordless")
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))

    plan = plan_mix(documents(spark, rows, SCHEMA), round_robin_curriculum())
    actual = plan.collect()
    assert "Python" not in physical_plan(plan) and "Arrow" not in physical_plan(plan)
    assert as_multiset(row.document[:3] for row in actual) == as_multiset(rows)
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in actual if row.document.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(
        row.size == len(split_words(row.document.text)) and row.document.size == "extra"
        for row in actual
    )
    assert all(
        row.taken == len(row.positions) * row.size <= 3 * row.size for row in actual
    )

    configure("spark.sql.shuffle.partitions", 3)
    repartitioned = plan_mix(
        documents(spark, rows[::-1], SCHEMA), round_robin_curriculum()
    ).collect()
    assert as_multiset(repartitioned) == as_multiset(actual)


def test_training_order_follows_schedules(spark):
    rows = [
        (seed, make_random_text(seed, 10), source)
        for source in ("early", "late", "never")
        for seed in range(400)
    ]
    plan = plan_mix(
        documents(spark, rows, SCHEMA), round_robin_curriculum([(2, 0), (0, 2), (0, 0)])
    )
    samples = build_training_order(plan).collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert Counter((row.document.source, row.epoch) for row in samples) == {
        (source, epoch): count
        for source in ("early", "late")
        for epoch, count in enumerate((400, 200))
    }
    late_fractions = (
        np.array([row.document.source == "late" for row in samples])
        .reshape(4, -1)
        .mean(axis=1)
    )
    assert late_fractions == pytest.approx([1 / 8, 3 / 8, 5 / 8, 7 / 8], abs=0.01)


def test_schedule_quantile_inverts_cdf(spark):
    cases = [
        ([1, 1], 0.3, 0.3),
        ([0, 2], 0.25, 0.5),
        ([0, 0, 4], 0.25, 0.75),
        ([2, 0, 0, 2], 0.625, 5 / 6),
    ]
    df = create_local_dataframe(
        spark, cases, "schedule array<double>, share double, expected double"
    )
    for expected, actual in df.select(
        "expected", schedule_quantile(col("schedule"), col("share"))
    ).collect():
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, " ", None)]], ids=["no rows", "no words"]
)
def test_input_without_words_produces_no_samples(spark, rows):
    actual = plan_mix(
        documents(spark, rows, SCHEMA), round_robin_curriculum()
    ).collect()
    assert [(row.target, row.taken, row.positions) for row in actual] == [
        (0.0, 0, [])
    ] * len(rows)
