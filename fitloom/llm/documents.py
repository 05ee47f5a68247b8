"""Document table definitions, and column expressions for document ids and text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    xxhash64,
)

from fitloom.frames import rebalance_scan
from fitloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

_MAX_DOC_ID = 2**63 - 1


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table from ``data_dir``, repartitioning it if there are too few partitions for the cores."""
    return rebalance_scan(DOCUMENTS.load(spark, data_dir))


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def normalise_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return regexp_replace(text, r"[\t\n\x0B\f\r]", " ")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on one literal character is faster than regex matching."""
    return array_remove(split(normalise_whitespace(text), " "), "")


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def lines(text: Column) -> Column:
    return split(text, "\n")


def document_key() -> Column:
    """Build a non-null key that sorts by ``doc_id`` and is equal only for rows with the same id and text."""
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("id"),
        xxhash64(doc_id, text_or_empty()).alias("hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the document key as ``doc``, and ``text``."""
    return docs.select(
        "doc_id", document_key().alias("doc"), text_or_empty().alias("text")
    )


def document_struct(columns: Sequence[str] = ("*",)) -> Column:
    """Nest the columns in a ``document`` struct to avoid name collisions with an operator's internal columns."""
    return struct(*columns).alias("document")


def array_sum(values: Column, sql_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(sql_type), lambda acc, x: acc + x)
