import csv
import io
import random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, repeat, size, transform

from fitloom.frames import create_local_dataframe
from fitloom.functions.csv_text import parse_value, split_fields, split_records


def field_text(field: Column) -> Column:
    return parse_value(field, "string")


def test_csv_writer_output_round_trips(spark):
    # Generate random synthetic fields with a high proportion of CSV special characters.
    characters = '",\r\n a\\é\U0001f600'
    rng, files = random.Random(0), []
    for _ in range(300):
        records = [
            [
                "".join(rng.choices(characters, k=rng.randrange(6)))
                for _ in range(rng.randint(1, 5))
            ]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO(newline="")
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            records
        )
        files.append(
            (buffer.getvalue().removesuffix(rng.choice([line_ending, ""])), records)
        )

    df = create_local_dataframe(spark, [(text,) for text, _ in files], "text string")
    parsed = transform(
        split_records(col("text")),
        lambda record: transform(split_fields(record), field_text),
    )
    expected = [
        [[field or None for field in record] for record in records]
        for _, records in files
    ]
    assert [row[0] for row in df.select(parsed).collect()] == expected


def test_large_quoted_field_does_not_cause_stack_overflow(spark):
    text = concat(lit('1,"'), repeat(lit('a"",\n'), 200_000), lit('",2'))
    fields = split_fields(split_records(text)[0])
    assert tuple(
        spark.range(1).select(size(fields), length(field_text(fields[1]))).first()
    ) == (3, 800_000)


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("int", {"+07": 7, "-2147483648": -(2**31), "2147483648": None}),
        ("int", {"4.0": None, " 4": None, "4\n": None, "-": None}),
        (
            "bigint",
            {"2147483648": 2**31, "0" * 30 + "1": 1, "9" * 19: None, "1e3": None},
        ),
        (
            "float",
            {
                "-.75": -0.75,
                "2.": 2.0,
                "16777217": 2.0**24,
                "1e39": None,
                "NaN": None,
                "1f": None,
                ".": None,
            },
        ),
        (
            "double",
            {
                "1e39": 1e39,
                "1E-2": 0.01,
                "1e999": None,
                "Infinity": None,
                "1e": None,
                "0x1p3": None,
            },
        ),
    ],
)
def test_numeric_parsing_is_strict(spark, data_type, values):
    df = create_local_dataframe(spark, [(text,) for text in values], "text string")
    assert (
        dict(df.select("text", parse_value(col("text"), data_type)).collect()) == values
    )
