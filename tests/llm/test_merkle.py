import hashlib

import pytest
from pyspark.sql.functions import col

from fitloom.frames import create_local_dataframe
from fitloom.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
)
from tests.llm.corpora import (
    as_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_nodes_hash_their_children_and_distinct_texts_have_distinct_roots(spark):
    texts = [text for _, text in make_edge_case_rows()] + [
        "a\nb",
        "b\na",
        "a\nb\n",
        "ab",
        "a\n\nb",
        "x\n" * 50_000,
    ]
    trees = dict(
        fingerprint_documents(documents(spark, list(enumerate(texts)))).collect()
    )
    for doc_id, tree in trees.items():
        lines, offset = (texts[doc_id] or "").split("\n"), 0
        for section in tree.sections:
            leaves = [
                (sha256(f"P{line}")[:32], len(line))
                for line in lines[offset : offset + len(section.paragraphs)]
            ]
            assert (section.first, section.paragraphs) == (offset, leaves)
            assert (
                section.hash
                == sha256("S" + "".join(leaf_hash for leaf_hash, _ in leaves))[:32]
            )
            offset += len(leaves)
        assert offset == len(lines)
        assert tree.root == sha256(
            "D" + "".join(section.hash for section in tree.sections)
        )
    assert len({tree.root for tree in trees.values()}) == len(
        {text or "" for text in texts}
    )
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_similarity_is_fraction_of_characters_in_shared_paragraphs(spark):
    cases = [
        ("", "", 1.0),
        ("", "\n", 0.0),
        ("abc", "abd", 0.0),
        ("abc\nd", "abc\nefg", 0.6),
        ("a\nb\na", "b\na", 1.0),
    ]
    df = create_local_dataframe(
        spark, cases, "first string, second string, expected double"
    )
    similarity = tree_similarity(merkle_tree(col("first")), merkle_tree(col("second")))
    for expected, actual in df.select("expected", similarity).collect():
        assert actual == pytest.approx(expected)


def test_diff_locates_edits_and_other_section_hashes_are_unchanged(spark):
    lines = make_random_text(1, 1000, 5).split("\n")
    edited = [*lines[:10], "inserted", *lines[10:150], "changed", *lines[151:]]
    old_trees = fingerprint_documents(
        documents(spark, [(1, "\n".join(lines)), (2, "gone"), *make_edge_case_rows()])
    )
    new_trees = fingerprint_documents(
        documents(
            spark, [(1, "\n".join(edited)), (None, "new"), *make_edge_case_rows()]
        )
    )
    assert as_multiset(
        diff_paragraphs(old_trees, new_trees).drop("section").collect()
    ) == [
        (1, "added", 10, 8),
        (1, "added", 151, 7),
        (1, "removed", 150, len(lines[150])),
        (2, "removed", 0, 4),
        (None, "added", 0, 3),
    ]
    old_hashes, new_hashes = (
        {section.hash for section in df.filter("doc_id = 1").first().tree.sections}
        for df in (old_trees, new_trees)
    )
    assert len(new_hashes - old_hashes) <= 4 < len(new_hashes) / 5
