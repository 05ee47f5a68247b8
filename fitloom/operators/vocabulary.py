"""Frequency-based indexing for categorical columns of any cardinality.

Values are indexed from 0 by descending frequency, with ties broken in code point order. This matches MLlib's
``StringIndexer``, but the vocabulary stays in a DataFrame instead of being collected into one process.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    expr,
    octet_length,
    sort_array,
    struct,
    when,
)

from fitloom.frames import create_local_dataframe, materialize
from fitloom.functions.sql_text import column, quote_name, text_literal
from fitloom.operators.lookup import join_lookup
from fitloom.operators.ranking import with_row_number
from fitloom.settings import INLINE_VALUES

ENTRIES_SCHEMA = (
    "column_name string, category string, frequency bigint, category_index int"
)
# Columns with a category longer than this use a lookup join instead of being inlined in the query plan.
INLINE_TEXT_BYTES = 4096


def unpivot_categories(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` into ``column_name`` and non-null ``category``, retaining the columns in ``keep``."""
    stack_args = ", ".join(
        f"{text_literal(name)}, string({quote_name(name)})" for name in cols
    )
    unpivoted_df = df.selectExpr(
        *map(quote_name, keep),
        f"stack({len(cols)}, {stack_args}) AS (column_name, category)",
    )
    return unpivoted_df.filter("category IS NOT NULL")


def rank_categories(
    counts_df: DataFrame,
    frequency_col: str = "frequency",
    output_col: str = "category_index",
) -> DataFrame:
    """Add each category's index to ``counts_df``, which must already be materialized."""
    return with_row_number(
        counts_df, "column_name", [desc(frequency_col), asc("category")], output_col
    )


def index_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and rank the values of all the given columns in a single pass."""
    counts_df = (
        unpivot_categories(df, cols)
        .groupBy("column_name", "category")
        .agg(count("*").alias("frequency"))
    )
    return rank_categories(materialize(counts_df))


def compare_indexes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare category counts and indexes in two vocabularies, adding a ``status``: new, gone, same or moved."""
    old_df = old_df.withColumnsRenamed(
        {"frequency": "old_rows", "category_index": "old_index"}
    )
    new_df = new_df.withColumnsRenamed(
        {"frequency": "new_rows", "category_index": "new_index"}
    )
    joined_df = old_df.join(new_df, ["column_name", "category"], "full").fillna(
        0, ["old_rows", "new_rows"]
    )
    status = (
        when(col("old_rows") == 0, "new")
        .when(col("new_rows") == 0, "gone")
        .when(col("old_index") == col("new_index"), "same")
        .otherwise("moved")
    )
    comparison_cols = ("old_rows", "new_rows", "old_index", "new_index")
    return joined_df.select(
        "column_name", "category", *comparison_cols, status.alias("status")
    )


@dataclass(frozen=True)
class Vocabulary:
    """Ranked category ``entries``, each column's cardinality, and the values of columns small enough to inline."""

    entries: DataFrame
    sizes: Mapping[str, int]
    short_columns: Mapping[str, list[str]]

    @classmethod
    def empty(cls, spark: SparkSession) -> "Vocabulary":
        """Create a vocabulary with no columns."""
        return cls(create_local_dataframe(spark, [], ENTRIES_SCHEMA), {}, {})

    @classmethod
    def learn(cls, df: DataFrame, cols: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary by counting and ranking the values of ``cols``."""
        return (
            cls.from_entries(index_categories(df, cols), cols)
            if cols
            else cls.empty(df.sparkSession)
        )

    @classmethod
    def from_entries(cls, entries_df: DataFrame, cols: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from :func:`index_categories`-style rows, collecting only each column's top values."""
        inline_limit = INLINE_VALUES.of(entries_df.sparkSession)
        can_inline = (col("category_index") < inline_limit) & (
            octet_length("category") <= INLINE_TEXT_BYTES
        )
        top_entries = sort_array(
            collect_list(when(can_inline, struct("category_index", "category")))
        )
        summary_rows = (
            entries_df.groupBy("column_name")
            .agg(count("*"), top_entries["category"])
            .collect()
        )
        observed_stats = {name: (size, values) for name, size, values in summary_rows}
        column_stats = {name: observed_stats.get(name, (0, [])) for name in cols}
        return cls(
            entries_df,
            {name: size for name, (size, _) in column_stats.items()},
            {
                name: values
                for name, (size, values) in column_stats.items()
                if len(values) == size
            },
        )

    def mostly_numbers(self) -> list[str]:
        """Return the columns where most non-null values are numeric, e.g. those read as strings due to an ``n/a``."""
        numeric_surplus = expr(
            "sum(if(try_cast(category AS double) IS NULL, -frequency, frequency)) AS balance"
        )
        mostly_numeric_df = (
            self.entries.groupBy("column_name")
            .agg(numeric_surplus)
            .filter("balance > 0")
        )
        return sorted(row.column_name for row in mostly_numeric_df.collect())

    def with_indexes(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add category index columns. ``output_cols`` maps each input column to its output column.

        Nulls and unseen values get a null index. Small vocabularies are inlined to avoid a join.
        """
        inline_exprs = {}
        for input_col, output_col in output_cols.items():
            if input_col in self.short_columns:
                inline_exprs[output_col] = expr(
                    _build_index_sql(input_col, self.short_columns[input_col])
                )
            else:
                df = self._join_index(df, input_col, output_col)
        return df.withColumns(inline_exprs)

    def _join_index(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        lookup_df = self.entries.filter(col("column_name") == input_col).selectExpr(
            "category AS _category", "category_index AS _index"
        )
        joined_df = join_lookup(
            df.withColumn("_category", column(input_col).cast("string")),
            lookup_df,
            "_category",
        )
        return joined_df.withColumn(output_col, col("_index")).drop(
            "_category", "_index"
        )


def _build_index_sql(input_col: str, categories: Sequence[str]) -> str:
    """Build a SQL map lookup from category to index. Frequent categories come first to minimize comparisons."""
    if not categories:
        return "int(NULL)"
    map_args = ", ".join(
        f"{text_literal(category)}, {index}"
        for index, category in enumerate(categories)
    )
    return f"try_element_at(map({map_args}), string({quote_name(input_col)}))"
