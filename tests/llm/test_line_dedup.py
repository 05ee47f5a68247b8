from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from fitloom.folders import list_folder, get_checkpoint_dir
from fitloom.frames import create_local_dataframe
from fitloom.llm import line_buckets, line_dedup, scratch
from fitloom.llm.edit_distance import are_similar, levenshtein, similar_pairs
from fitloom.llm.line_dedup import LineDedupSettings, deduplicate_lines
from fitloom.llm.line_traits import extract_line_features
from fitloom.llm.scratch import stored
from fitloom.llm.simhash import simhash
from tests.llm.corpora import (
    as_multiset,
    documents,
    find_connected_components,
    id_order,
    make_edge_case_rows,
    make_random_text,
    add_typos,
)
from tests.support.compare import physical_plan


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force(rows, settings):
    """Yield the expected deduplicated rows by comparing all pairs of lines on edit similarity alone."""
    distinct_rows = sorted(set(rows), key=lambda row: id_order(row[0]))
    occurrences = defaultdict(list)
    for doc_index, (_, text) in enumerate(distinct_rows):
        for line_no, line in enumerate((text or "").split("\n")):
            if normalized := " ".join(
                regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())
            ):
                occurrences[normalized].append((doc_index, line_no))
    trigrams = {line: Counter(zip(line, line[1:], line[2:])) for line in occurrences}

    def is_near_duplicate(a: str, b: str) -> bool:
        max_length = max(len(a), len(b))
        max_distance = (100 - settings.min_percent) * max_length // 100
        # Prune with two exact bounds for speed: an edit changes the length by at most one and affects at most three trigrams.
        is_candidate = (
            abs(len(a) - len(b)) <= max_distance
            and (trigrams[a] & trigrams[b]).total() >= max_length - 2 - 3 * max_distance
        )
        return is_candidate and levenshtein(a, b) <= max_distance

    edges = [pair for pair in combinations(occurrences, 2) if is_near_duplicate(*pair)]
    removed = {
        position
        for component in find_connected_components(occurrences, edges)
        for position in sorted(sum(map(occurrences.get, component), []))[1:]
    }
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (distinct_rows.index((doc_id, text)), line_no) not in removed
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def run_line_dedup(spark, rows, settings=LineDedupSettings()):
    deduped = deduplicate_lines(documents(spark, rows), settings)
    return as_multiset(
        deduped.select("document.doc_id", "text", "n_lines", "n_removed").collect()
    )


@pytest.mark.parametrize(
    "settings",
    [LineDedupSettings(), LineDedupSettings(min_percent=98, blocks=4, block_bytes=1)],
    ids=["default", "many strays"],
)
def test_line_dedup_matches_brute_force(spark, settings):
    def make_text(seed: int) -> str:
        variants = (
            add_typos(make_random_text(base_seed, 40), seed, seed % 5)
            for base_seed in range(seed % 4)
        )
        return "\n".join(
            [make_random_text(100 + seed, 12), *variants, "", "All rights reserved."]
        )

    rows = [
        (seed * 37 % 101, make_text(seed)) for seed in range(101)
    ] + make_edge_case_rows()
    assert run_line_dedup(spark, rows, settings) == as_multiset(
        brute_force(rows, settings)
    )


def test_recall_is_at_least_90_percent_at_every_line_length(spark):
    # Synthetic lines, each paired with a copy that has a sixth of its words replaced or half of them misspelt.
    rows, case_by_doc_id = [], {}
    for seed in range(1400):
        n_words = (1, 3, 6, 10, 20, 50, 150)[seed % 7]
        has_typos = seed % 2
        line = make_random_text(seed, n_words)
        words = [
            make_random_text(10**6 + 200 * seed + i, 1) if i % 6 == 5 else word
            for i, word in enumerate(line.split())
        ]
        variant = (
            add_typos(line, seed, max(n_words // 2, 1))
            if has_typos
            else " ".join(words)
        )
        if 0 < 5 * levenshtein(line, variant) <= max(len(line), len(variant)):
            rows.append((seed, f"{line}\n{variant}"))
            case_by_doc_id[seed] = n_words, has_typos
    hits_by_case = defaultdict(list)
    for doc_id, _, _, n_removed in run_line_dedup(spark, rows):
        hits_by_case[case_by_doc_id[doc_id]].append(n_removed > 0)
    recalls = {case: np.mean(hits) for case, hits in hits_by_case.items()}
    assert len(recalls) == 12 and min(recalls.values()) >= 0.9, recalls


def test_tiling_large_bucket_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 4)
    # Synthetic typo variants: they share buckets, but each meets the similarity threshold only with its own copy.
    variants = [add_typos(make_random_text(1, 40), seed, 6) for seed in range(40)]
    rows = list(enumerate(variants + [f"{line}s" for line in variants]))
    settings = LineDedupSettings(min_percent=99)
    assert run_line_dedup(spark, rows, settings) == as_multiset(
        brute_force(rows, settings)
    )


def test_only_removed_lines_checkpoint_remains_on_disk(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    initial_entries = set(list_folder(spark, checkpoint_dir))
    assert run_line_dedup(spark, [(1, "one two three\none two threes")]) == [
        (1, "one two three", 2, 1)
    ]
    assert [
        name.rpartition("-")[0]
        for name in set(list_folder(spark, checkpoint_dir)) - initial_entries
    ] == ["removed-lines"]


def test_feature_tables_are_deleted_after_last_use(spark, monkeypatch):
    def spy_write(df, path):
        table_dir = Path(path.removeprefix("file:"))
        name = table_dir.name.partition("-")[2]
        tables_on_disk[name] = {
            table_name
            for table_name, feature_dir in feature_dirs.items()
            if feature_dir.exists()
        }
        if "traits" in df.columns:
            feature_dirs[name] = table_dir
        return original(df, path)

    tables_on_disk = {}
    feature_dirs = {}
    original = scratch._written
    monkeypatch.setattr(scratch, "_written", spy_write)
    assert run_line_dedup(spark, [(1, "one two three\none two threes")]) == [
        (1, "one two three", 2, 1)
    ]
    assert tables_on_disk["likely-pairs"] == {"seated-lines"}
    assert tables_on_disk["candidate-lines"] == set()


def test_near_duplicates_need_few_comparisons_per_line_across_passes(
    spark, monkeypatch
):
    pair_counts, original = [], line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original(*args),
    )
    monkeypatch.setattr(line_buckets, "_PASS_LINES", 200)
    monkeypatch.setattr(line_buckets, "_PASS_COPIES", 20)
    # Synthetic typo variants of two lines: only one has enough variants to produce large buckets.
    rows = [
        (seed, add_typos(make_random_text(seed // 400, 40), seed, 1))
        for seed in range(600)
    ]
    assert {doc_id for doc_id, text, _, _ in run_line_dedup(spark, rows) if text} == {
        0,
        400,
    }
    assert sum(pair_counts) < 5 * len(rows)


def test_below_threshold_pairs_in_large_buckets_are_not_materialized(
    spark, monkeypatch
):
    pair_counts, original = [], line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original(*args),
    )
    monkeypatch.setattr(line_dedup, "CROWD_LINES", 8)
    # Synthetic typo variants: they share buckets, but each meets the similarity threshold only with its own copy.
    variants = [add_typos(make_random_text(1, 40), seed, 3) for seed in range(80)]
    rows = list(enumerate(variants + [f"{line}s" for line in variants]))
    settings = LineDedupSettings(min_percent=99)
    assert run_line_dedup(spark, rows, settings) == as_multiset(
        brute_force(rows, settings)
    )
    assert sum(pair_counts) < 5 * len(rows)


def test_each_pass_shuffles_only_its_own_bucket_members(spark, monkeypatch):
    def spy_store(df, name):
        plans[name].append(physical_plan(df))
        return stored(df, name)

    monkeypatch.setattr(line_buckets, "_PASS_LINES", 2)
    monkeypatch.setattr(line_buckets, "_PASS_COPIES", 25)
    plans = defaultdict(list)
    line = make_random_text(1, 40)
    settings = LineDedupSettings()
    features = [
        record.tobytes()
        for record in extract_line_features(pa.array([line, f"{line}s"]), settings)
    ]
    lines = stored(
        create_local_dataframe(spark, enumerate(features), "node long, traits binary"),
        "lines",
    )
    assert line_buckets.LineBuckets(
        lines, settings, 8, spy_store
    ).small_pairs().collect() == [(1, 0)]
    shuffle_counts = [plan.count("hashpartitioning") for plan in plans["likely-pairs"]]
    assert len(shuffle_counts) > 1 and set(shuffle_counts) == {1}


def test_shuffle_payload_is_eight_bytes_per_key(spark, monkeypatch):
    shuffled_rows = []
    original = line_buckets.gathered
    monkeypatch.setattr(
        line_buckets,
        "gathered",
        lambda *args: shuffled_rows.extend(args[0].collect()) or original(*args),
    )
    settings = LineDedupSettings()
    features = extract_line_features(
        pa.array([make_random_text(seed, seed) for seed in range(1, 50)]), settings
    )
    lines = create_local_dataframe(
        spark,
        enumerate(record.tobytes() for record in features),
        "node long, traits binary",
    )
    line_buckets.LineBuckets(lines, settings, 8, stored)
    assert (
        sum(len(row.parcel) for row in shuffled_rows)
        == 8 * (settings.blocks + 64 * features["n_sketches"]).sum()
    )


def test_texts_are_fetched_once_for_all_comparisons(spark, monkeypatch):
    fetch_calls = []
    original = line_dedup._with_plain_text
    monkeypatch.setattr(
        line_dedup,
        "_with_plain_text",
        lambda *args: fetch_calls.append(args) or original(*args),
    )
    monkeypatch.setattr(line_dedup, "CROWD_LINES", 8)
    # Synthetic typo variants of two lines: only one has enough variants to produce large buckets.
    rows = [
        (seed, add_typos(make_random_text(seed // 30, 40), seed, 1))
        for seed in range(34)
    ]
    assert {doc_id for doc_id, text, _, _ in run_line_dedup(spark, rows) if text} == {
        0,
        30,
    }
    assert len(fetch_calls) == 1


def test_group_id_join_broadcasts_small_lookup_table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    pairs = create_local_dataframe(spark, [(2, 1), (3, 1)], "a long, b long")
    joined = line_dedup._with_group_id(
        pairs,
        create_local_dataframe(spark, [(2, 0)], "node long, root long"),
        "a",
        "of_a",
    )
    assert "hashpartitioning" not in physical_plan(joined)
    assert sorted(joined.collect()) == [(2, 1, 0), (3, 1, 3)]


def test_keeps_first_occurrence_and_lines_with_reordered_words(spark):
    line = make_random_text(1, 200)
    reordered = " ".join(reversed(line.split()))
    rows = [
        (2, f"{line.upper()}!\n---\nown\n{reordered}"),
        (1, f"{add_typos(line, 0, 1)}\n---\nHello, world\nhello world"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, f"{add_typos(line, 0, 1)}\n---\nHello, world", 4, 1),
        (2, f"---\nown\n{reordered}", 4, 1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "\n--\n")]], ids=["no rows", "no words"])
def test_input_without_words_is_unchanged(spark, rows):
    assert run_line_dedup(spark, rows) == [
        (doc_id, text, 3, 0) for doc_id, text in rows
    ]


def test_simhash_is_locality_sensitive_and_independent_of_batch():
    texts = [
        make_random_text(1, 900),
        add_typos(make_random_text(1, 900), 0, 9),
        make_random_text(2, 900),
        "",
        "one",
    ]
    signatures = simhash(pa.array(texts), 32)
    assert np.bitwise_count(signatures[0] ^ signatures[1]).sum() < 30
    assert 100 < np.bitwise_count(signatures[0] ^ signatures[2]).sum() < 156
    assert signatures.tolist() == [
        simhash(pa.array([text]), 32)[0].tolist() for text in texts
    ]


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*(st.text("abé ", max_size=size) for size in (30, 3, 3))), max_size=5
    )
)
def test_edit_distance_matches_reference_implementation(parts):
    left, right = ("".join(part[0] + part[side] for part in parts) for side in (1, 2))
    distance = reference_edit_distance(left, right)
    assert levenshtein(left, right) == distance
    for percent in (50, 80, 95):
        assert are_similar(left, right, percent) == (
            100 * distance <= (100 - percent) * max(len(left), len(right))
        )


@pytest.mark.parametrize("percent", [20, 50, 80, 95])
def test_batched_similarity_matches_unbatched(percent):
    # Synthetic strings, each paired with a copy that has a random fraction of its characters deleted, replaced or doubled.
    rng = np.random.default_rng(percent)
    texts = ["".join(rng.choice(list("abé 😀"), size % 330)) for size in range(3300)]
    variants = [
        "".join(
            ("", "b", char * 2)[rng.integers(3)] if rng.random() < edit_rate else char
            for char in text
        )
        for text, edit_rate in zip(texts, rng.random(len(texts)))
    ]
    expected = [are_similar(*pair, percent) for pair in zip(texts, variants)]
    assert similar_pairs(texts, variants, percent).tolist() == expected
    assert similar_pairs([], [], percent).tolist() == []
