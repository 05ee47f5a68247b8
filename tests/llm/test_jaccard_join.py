import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import jaccard_join
from fitloom.llm.incidence import intersection_sizes
from fitloom.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_groups,
)
from tests.llm.corpora import (
    as_multiset,
    documents,
    find_connected_components,
    id_order,
    make_edge_case_rows,
    make_random_text,
    split_words,
    add_typos,
)


def brute_force(rows, shingle_words=5, min_percent=80):
    doc_ids = [doc_id for doc_id, _ in rows]
    shingles = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingles.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= min_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (
            doc_ids[node],
            len(shingles[node]),
            min((doc_ids[member] for member in component), key=id_order),
            sum(node in edge for edge in edges),
        )
        for component in find_connected_components(range(len(rows)), edges)
        for node in component
    ]


def near_duplicate_docs() -> list[tuple[int, str]]:
    """Return near-duplicates above and below the threshold, a transitive chain, exact duplicates and texts sharing only boilerplate."""
    base_text = make_random_text(1, 150)
    boilerplate = make_random_text(2, 90)
    chain_words = make_random_text(3, 400).split()
    texts = [add_typos(base_text, seed, seed % 5) for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 9)]
    texts += [
        f"{boilerplate} {make_random_text(100 + seed, 2 * seed)}" for seed in range(25)
    ]
    texts += [make_random_text(200 + seed, seed) for seed in range(1, 30)] * 2
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(block_rows=8, block_shingles=900),
        JaccardSettings(3, 30, block_rows=50),
    ],
    ids=["default", "many blocks", "loose"],
)
def test_groups_and_edge_counts_match_brute_force(spark, settings):
    rows = near_duplicate_docs() + make_edge_case_rows()
    actual = jaccard_groups(documents(spark, rows), settings).collect()
    assert as_multiset(actual) == as_multiset(
        brute_force(rows, settings.shingle_words, settings.min_percent)
    )


def test_threshold_is_inclusive_and_dedup_keeps_one_document_per_group(spark):
    short_words = make_random_text(4, 14).split()
    long_words = make_random_text(5, 104).split()
    word_lists = [short_words[:12], short_words, long_words, long_words[:83], [], []]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]
    docs = documents(spark, [*rows, rows[2], (None, rows[0][1])])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert as_multiset(deduped.select("doc_id", "doc").collect()) == [
        (doc_id, "extra") for doc_id in (0, 2, 3, 4, 5)
    ]


def test_templated_documents_enter_matrix_product_once_per_length(spark, monkeypatch):
    # Texts with 2-word suffixes match each other, 20-word suffixes match only shorter texts, and 40-word suffixes match nothing.
    template = make_random_text(6, 104)
    tile_counts = []
    original = jaccard_join._multiply
    suffixes = [
        make_random_text(1000 * length + seed, length)
        for length in (2, 20, 40)
        for seed in range(40)
    ]
    rows = list(
        enumerate(
            f"{template} {suffix}"
            for suffix in [*suffixes, suffixes[0], suffixes[50], ""]
        )
    )
    monkeypatch.setattr(
        jaccard_join,
        "_multiply",
        lambda *args: tile_counts.append(args[1].count()) or original(*args),
    )
    assert as_multiset(jaccard_groups(documents(spark, rows)).collect()) == as_multiset(
        brute_force(rows)
    )
    assert tile_counts == [3]


def test_empty_input_returns_no_groups(spark):
    actual = jaccard_groups(documents(spark, []))
    assert (actual.columns, actual.count()) == (
        ["doc_id", "n_shingles", "component_id", "n_links"],
        0,
    )


def test_intersection_sizes_handles_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    sets = [
        {*rng.integers(0, 20, 9).tolist(), *rng.integers(0, 3000, 30).tolist()}
        for _ in range(160)
    ]
    left, right = sets[:70], sets[70:]
    actual = intersection_sizes(
        *(pa.array([sorted(items) for items in side]) for side in (left, right))
    )
    assert actual.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]
