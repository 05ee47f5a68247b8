import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from fitloom.llm.suffix_dedup import build_index_in_batches, remove_duplicate_substrings
from fitloom.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    as_multiset,
    documents,
    id_order,
    make_edge_case_rows,
    make_random_text,
    add_typos,
)


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = [True] * width
            seen.add(data[start : start + width])
        runs = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            deduplicated,
        )
    return as_multiset(results[row] for row in rows)


def run_suffix_dedup(docs, index):
    rows = remove_duplicate_substrings(docs, index).collect()
    return as_multiset(
        (row.document.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


def corpus() -> list[tuple[int, str]]:
    """Build a corpus with duplicates, near-threshold overlaps, boilerplate, periodic texts and mid-character splits."""
    rng = random.Random(0)
    base = make_random_text(1, 300)
    boilerplate = make_random_text(2, 22)
    texts = [add_typos(base, seed, seed) for seed in range(12)]
    texts += [
        f"{make_random_text(20 + size, 5)}#{base[7 * size : 8 * size]}#{make_random_text(size, 5)}"
        for size in range(95, 106)
    ]
    texts += [
        f"{make_random_text(300 + seed, 15)} {boilerplate} {make_random_text(600 + seed, 15)}"
        for seed in range(200)
    ]
    texts += [
        "ab" * 50,
        "ab" * 51,
        "x" * 99,
        "é" + "日本" * 40 + "本",
        "è" + "日本" * 20 + "旦",
        make_random_text(3, 40) * 2,
    ]
    texts += ["".join(rng.choices("ab", (30, 1), k=600)) for _ in range(6)]
    rng.shuffle(texts)
    # Concatenated, the last two texts would duplicate the base text's prefix, but matches must not span documents.
    return list(enumerate([*texts, base[:60], base[60:120]]))


@pytest.mark.parametrize(("batches", "width"), [(4, 100), (1, 20)])
def test_suffix_dedup_matches_brute_force(spark, batches, width):
    rows = corpus() + make_edge_case_rows()
    docs = documents(spark, rows)
    assert run_suffix_dedup(
        docs, build_index_in_batches(docs, batches, width)
    ) == brute_force(rows, width)


def test_index_merges_equal_sized_levels_and_can_be_reopened(spark, tmp_path):
    rows, spans = corpus(), []
    (tmp_path / "batch-2" / "interrupted" / "record").mkdir(parents=True)
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path), shards=3)
        index.add(documents(spark, rows[4 - batch :: 5]))
        spans.append(index.level_spans())
    assert spans == [[(0, 1)], [(0, 2)], [(0, 2), (2, 1)], [(0, 4)], [(0, 4), (4, 1)]]
    assert run_suffix_dedup(documents(spark, rows), index) == brute_force(rows, 100)

    files = [tmp_path / row.file for level in index.levels() for row in level.collect()]
    prefix_arrays = [pq.read_table(file)["prefix"].to_pylist() for file in files]
    assert len(prefix_arrays) == 2 * 3 and all(
        prefixes == sorted(prefixes) for prefixes in prefix_arrays
    )
    assert len(set().union(*prefix_arrays)) == sum(map(len, prefix_arrays))
    with pytest.raises(ValueError, match="other values"):
        SuffixIndex(spark, str(tmp_path), shards=4)


def test_empty_table_returns_no_rows(spark):
    docs = documents(spark, [])
    assert run_suffix_dedup(docs, build_index_in_batches(docs)) == []
