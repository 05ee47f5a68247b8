"""Reader for directories of CSV files in which each file has its own header.

Spark's CSV reader applies one header to all files and pads or truncates lines with a different field count. This
module reads files as text, so large files remain splittable, and parses each line against its own file's header.
"""

import csv
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_csv,
    get,
    min_by,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from fitloom.frames import create_local_dataframe, materialize
from fitloom.functions.evaluation import bind, evaluate_once
from fitloom.operators.lookup import join_lookup


class CsvRecords(NamedTuple):
    """Parsed data lines and the column names found in the headers.

    Each row's ``texts`` holds the requested fields, or null if the line has the wrong field count.
    """

    rows: DataFrame
    found: set[str]


def read_csv_records(
    spark: SparkSession,
    path: str,
    options: Mapping[str, object],
    columns: Sequence[str],
    rename: Callable[[str], str],
) -> CsvRecords:
    """Read ``columns``, using ``rename`` to normalize header names. Columns missing from a file are null.

    Empty lines and repeated headers are skipped. Multiline records are not supported.
    """
    options = {name.lower(): str(value) for name, value in options.items()}
    lines = spark.read.load(path, "text", **options).filter(col("value") != "")
    file = col("_metadata.file_path").alias("file")
    line = col("value")
    line_order = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    by_file = lines.select(file, line, line_order).groupBy("file")
    files = materialize(
        by_file.agg(min_by(line, "place").alias("header"), count("*").alias("count"))
    )

    dialect = {
        "delimiter": options.get("sep", options.get("delimiter", ",")),
        "quotechar": options.get("quote", '"'),
    }
    headers = [row.header for row in files.select("header").distinct().collect()]
    names = {
        header: list(map(rename, next(csv.reader([header], **dialect))))
        for header in headers
    }
    indices = {
        header: [cols.index(name) if name in cols else -1 for name in columns]
        for header, cols in names.items()
    }
    layouts = [(header, len(names[header]), indices[header]) for header in headers]
    layouts = files.join(
        create_local_dataframe(
            spark, layouts, "header string, width int, places array<int>"
        ),
        "header",
    )

    records = join_lookup(
        lines.select(file, line), layouts.drop("count"), "file", files
    ).filter(line != col("header"))
    widths = sorted({len(cols) for cols in names.values()}) or [1]
    fields = coalesce(
        *(
            when(col("width") == width, _fields(line, width, options))
            for width in widths
        )
    )
    tokenized = records.select("places", evaluate_once(fields).alias("fields"))
    raw_values = when(
        col("fields").isNotNull(),
        transform("places", lambda index: get("fields", index)),
    )
    return CsvRecords(
        tokenized.select(evaluate_once(raw_values).alias("texts")),
        set().union(*names.values()),
    )


def _fields(line: Column, width: int, options: Mapping[str, str]) -> Column:
    """Parse a line into an array of fields, or null if the field count differs from ``width``."""
    names = [f"field_{index}" for index in range(width)]
    schema = ", ".join(f"{name} string" for name in [*names, "misfit"])
    parsed = from_csv(
        line,
        schema,
        {**options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "misfit"},
    )
    return bind(
        parsed,
        lambda record: when(
            record["misfit"].isNull(), array(*map(record.getField, names))
        ),
    )
