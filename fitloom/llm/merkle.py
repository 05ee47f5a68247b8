"""Document fingerprints as Merkle trees over paragraphs and sections, using only Spark SQL functions.

A leaf is the hash of a paragraph (one line of text), a section hashes its leaves, and the root hashes the
sections. Equal roots imply equal texts. When roots differ, only the differing sections need to be compared.
Sections use content-defined chunking: they end at blank lines and at paragraphs selected by hash, so an
insertion does not shift later section boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fitloom.functions.evaluation import bind
from fitloom.llm.documents import array_sum, lines, text_or_empty

# On average, one in this many non-blank paragraphs ends a section. Blank paragraphs always do.
SECTION_PARAGRAPHS = 4

# Leaf and section hashes are truncated to this many hex digits. The root keeps all 64.
BRANCH_HASH_LENGTH = 32


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``tree`` per row, preserving duplicates. Null and empty texts get the same tree."""
    return docs.select("doc_id", merkle_tree(text_or_empty()).alias("tree"))


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a struct of ``root`` and ``sections``.

    Each section has a ``hash``, the zero-based index of its ``first`` paragraph, and its ``paragraphs``, each
    with a ``hash`` and ``n_chars``.
    """
    leaves = transform(
        lines(text),
        lambda line: struct(
            _branch_hash("P", line).alias("hash"), length(line).alias("n_chars")
        ),
    )

    def build_tree(sections: Column) -> Column:
        return struct(
            _hash("D", array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    return bind(bind(leaves, _build_sections), build_tree)


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient (0 to 1) of two trees' paragraphs, weighted by character count.

    Duplicate paragraphs within a text count once. Equal roots short-circuit to 1.
    """

    def dice_coefficient(label_sets: Column) -> Column:
        shared_chars = _total_chars(array_intersect(label_sets[0], label_sets[1]))
        return coalesce(
            try_divide(
                2 * shared_chars,
                _total_chars(label_sets[0]) + _total_chars(label_sets[1]),
            ),
            lit(0.0),
        )

    leaf_labels = array(_leaf_labels(left), _leaf_labels(right))
    return when(left["root"] == right["root"], 1.0).otherwise(
        bind(leaf_labels, dice_coefficient)
    )


def diff_paragraphs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two fingerprint tables at paragraph level, comparing hashes top-down without reading the texts.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), and the ``section``, ``paragraph`` and ``n_chars``
    from the version containing the paragraph. Moved paragraphs are not reported. A document present in only one
    table is reported as entirely removed or added. Rows with the same id, including null, count as one document.
    """
    root_cols = [
        struct("doc_id").alias("id"),
        col("tree.root").alias("hash"),
        "tree.sections",
    ]
    versions = [old_df.select(root_cols), new_df.select(root_cols)]
    versions = [
        df.select("id", posexplode("sections").alias("section", "branch")).select(
            "id", "section", "branch.*"
        )
        for df in _anti_join_both_ways(*versions)
    ]
    versions = [
        df.select(
            "id", "section", "first", posexplode("paragraphs").alias("place", "leaf")
        ).select(
            "id", "section", (col("first") + col("place")).alias("paragraph"), "leaf.*"
        )
        for df in _anti_join_both_ways(*versions)
    ]
    removed_df, added_df = (
        df.select(
            "id.doc_id", lit(change).alias("change"), "section", "paragraph", "n_chars"
        )
        for df, change in zip(_anti_join_both_ways(*versions), ("removed", "added"))
    )
    return removed_df.unionByName(added_df)


def _build_sections(leaves: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        is_boundary = (leaf["n_chars"] == 0) | (
            pmod(xxhash64(leaf["hash"]), lit(SECTION_PARAGRAPHS)) == 0
        )
        return when(is_boundary | (index == size(leaves) - 1), index + 1)

    def build_section(start: Column, end: Column) -> Column:
        return bind(
            F.slice(leaves, start + 1, end - start),
            lambda section_leaves: struct(
                _branch_hash("S", array_join(section_leaves["hash"], "")).alias("hash"),
                start.alias("first"),
                section_leaves.alias("paragraphs"),
            ),
        )

    def split_into_sections(ends: Column) -> Column:
        return zip_with(
            F.slice(array_prepend(ends, 0), 1, size(ends)), ends, build_section
        )

    return bind(
        F.filter(transform(leaves, get_section_end), lambda end: end.isNotNull()),
        split_into_sections,
    )


def _anti_join_both_ways(left_df: DataFrame, right_df: DataFrame) -> list[DataFrame]:
    return [
        left_df.join(right_df, ["id", "hash"], "left_anti"),
        right_df.join(left_df, ["id", "hash"], "left_anti"),
    ]


def _leaf_labels(tree: Column) -> Column:
    # Encode leaves as strings: Spark intersects string arrays with a hash set, but compares structs pairwise.
    leaves = flatten(tree["sections"]["paragraphs"])
    return array_distinct(
        transform(
            leaves, lambda leaf: concat(leaf["hash"], leaf["n_chars"].cast("string"))
        )
    )


def _total_chars(labels: Column) -> Column:
    return array_sum(
        transform(
            labels,
            lambda label: substr(label, lit(BRANCH_HASH_LENGTH + 1)).cast("long"),
        )
    )


def _hash(level_prefix: str, content: Column) -> Column:
    return sha2(concat(lit(level_prefix), content), 256)


def _branch_hash(level_prefix: str, content: Column) -> Column:
    return substring(_hash(level_prefix, content), 1, BRANCH_HASH_LENGTH)
