"""Parsers for raw CSV exports stored in a table with one row per line or one row per file.

A line table has ``file_id``, ``line_no`` and ``line_text``. Line 1 is the header, files without a header
are skipped, and redelivered lines are deduplicated. A file's lines are never grouped into a single task.
A file table has ``file_id`` and ``file_text``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    expr,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from fitloom.frames import materialize, rebalance_scan
from fitloom.functions.csv_text import (
    is_decimal,
    parse_decimal,
    parse_integer,
    parse_value,
    split_fields,
    split_records,
)
from fitloom.functions.evaluation import evaluate_once
from fitloom.operators.lookup import join_lookup

HEADER = "header"
EMPTY = "empty_lines"
ACCEPTED = "accepted"
REJECTION_REASONS = WRONG_WIDTH, BAD_ID, BAD_NUMBER = (
    "wrong_width",
    "bad_id",
    "bad_number",
)
# From narrowest to widest: a column gets the first type that fits all its values.
INFERRED_TYPES = ("int", "bigint", "double", "string")
# A column value is limited to 2 GB, so with this many input splits no single file causes significant skew.
_EVEN_SPLITS = 64


def parse_by_header(
    lines: DataFrame, columns: Mapping[str, str], aliases: Mapping[str, str], key: str
) -> DataFrame:
    """Parse each line into typed ``columns`` and an ``outcome``, matching header names in any case or order.

    The outcome is the first that applies: header, empty line, field count mismatch with the header,
    missing or non-integer ``key``, non-empty numeric field that fails to parse, or accepted.
    """
    headers = _extract_headers(lines)
    header_names = {name: alias for alias, name in aliases.items()}
    lowercased = transform("names", lambda name: lower(name))
    indices = array(
        *(
            array_position(lowercased, header_names.get(name, name)).cast("int") - 1
            for name in columns
        )
    )
    layouts = headers.select(
        "file_id", size("names").alias("width"), indices.alias("places")
    )

    tokenized = _join_layouts(lines, layouts).withColumn(
        "fields", split_fields(col("line_text"))
    )
    # Spark generates separate code for this projection, which keeps the next one small enough to compile.
    reordered = tokenized.withColumns(
        {
            "texts": expr("transform(places, place -> get(fields, place))"),
            "fits": size("fields") == col("width"),
        }
    )
    parsed = reordered.withColumns(_cast_fields("texts", columns))

    invalid_number_sql = " OR ".join(
        f"({name} IS NULL AND get(texts, {index}) != '')"
        for index, (name, data_type) in enumerate(columns.items())
        if data_type != "string"
    )
    outcome = (
        when(col("line_no") == 1, HEADER)
        .when(col("line_text") == "", EMPTY)
        .when(~col("fits"), WRONG_WIDTH)
        .when(col(key).isNull(), BAD_ID)
        .when(expr(invalid_number_sql), BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    record = evaluate_once(struct(outcome.alias("outcome"), *columns))
    return parsed.withColumn("record", record).select(
        "file_id", "line_no", "line_text", "record.*"
    )


def count_outcomes(parsed: DataFrame) -> DataFrame:
    """Count each file's data lines, in total and by outcome, from the output of :func:`parse_by_header`."""
    counts = [
        count_if(col("outcome") == name).alias(name)
        for name in (EMPTY, *REJECTION_REASONS, ACCEPTED)
    ]
    return parsed.groupBy("file_id").agg(
        count_if(col("outcome") != HEADER).alias("data_lines"), *counts
    )


def parse_by_position(lines: DataFrame, data_type: str) -> DataFrame:
    """Parse data lines by position: drop the first field, use the last as ``label`` and the rest as ``features``.

    Fields that are not valid decimal numbers become null and keep their position.
    """
    values = transform("fields", lambda field: parse_decimal(field, data_type))
    parsed = _parse_data_lines(lines, _extract_headers(lines)).select(
        "file_id", "line_no", values.alias("values")
    )
    features = F.slice("values", 2, greatest(size("values") - 2, lit(0)))
    record = evaluate_once(
        struct(features.alias("features"), element_at("values", -1).alias("label"))
    )
    return parsed.withColumn("record", record).select("file_id", "line_no", "record.*")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the empty values for each column of each file."""
    headers = _extract_headers(lines)
    fields = _parse_data_lines(lines, headers).select(
        "file_id", posexplode("fields").alias("place", "text")
    )
    text, integer = col("text"), col("integer")
    values = fields.withColumn("integer", parse_integer(text, "bigint"))
    type_rank = (
        when(integer.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(integer.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(is_decimal(text), INFERRED_TYPES.index("double"))
        .when(text != "", INFERRED_TYPES.index("string"))
    )
    column_stats = values.groupBy("file_id", "place").agg(
        F.max(type_rank).alias("type_rank"), count_if(text == "").alias("null_count")
    )
    header_columns = headers.select(
        "file_id", posexplode("names").alias("place", "name")
    )
    return header_columns.join(column_stats, ["file_id", "place"], "left").select(
        "file_id",
        (col("place") + 1).alias("column_no"),
        col("name").alias("column_name"),
        coalesce(get(lit(list(INFERRED_TYPES)), "type_rank"), lit("string")).alias(
            "inferred_type"
        ),
        coalesce("null_count", lit(0)).alias("null_count"),
    )


def parse_files(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse files into typed records, skipping headers and records with the wrong field count.

    Quoted fields may span lines. Values that cannot be cast become null. Also supports streaming DataFrames.
    """
    records = files.select(
        "file_id", posexplode(split_records(col("file_text"))).alias("place", "record")
    )
    tokenized = _with_fields(
        rebalance_scan(records.filter(col("place") > 0), _EVEN_SPLITS), col("record")
    )
    typed = struct(
        *(value.alias(name) for name, value in _cast_fields("fields", columns).items())
    )
    parsed = tokenized.filter(size("fields") == len(columns)).select(
        "file_id", evaluate_once(typed).alias("record")
    )
    return parsed.select("file_id", "record.*")


def _cast_fields(array_col: str, columns: Mapping[str, str]) -> dict[str, Column]:
    """Build a typed expression for each column from an array with one string per column."""
    return {
        name: parse_value(get(array_col, index), dtype)
        for index, (name, dtype) in enumerate(columns.items())
    }


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = (
        lines.filter(col("line_no") == 1)
        .select("file_id", col("line_text").alias("header"))
        .distinct()
    )
    return materialize(first_lines.withColumn("names", split_fields(col("header"))))


def _join_layouts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Deduplicate lines and join each to its file's header metadata, which must include ``width``."""
    deduplicated = (
        lines.select("file_id", "line_no", "line_text")
        .filter(col("line_no") >= 1)
        .distinct()
    )
    joined = join_lookup(
        deduplicated, layouts, "file_id", lines.groupBy("file_id").count()
    )
    return joined.filter(col("width").isNotNull())


def _parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split lines into ``fields``, dropping those that equal the header or have a different field count."""
    joined = _join_layouts(
        lines, headers.select("file_id", "header", size("names").alias("width"))
    )
    tokenized = _with_fields(
        joined.filter(col("line_text") != col("header")), col("line_text")
    )
    return tokenized.filter(size("fields") == col("width"))


def _with_fields(df: DataFrame, record: Column) -> DataFrame:
    return df.withColumn("fields", evaluate_once(split_fields(record)))
