import pytest

from fitloom.frames import create_local_dataframe
from fitloom.functions.vectors import to_dense_vector
from fitloom.sources.tables import (
    Location,
    Table,
    read_table,
    read_schemaless_table,
    write_table,
)

PEOPLE = Table(
    "people",
    {"id": "bigint", "home_town": "string", "age": "int"},
    {"years": "age"},
    optional=["id"],
)


@pytest.mark.parametrize("data_format", ["parquet", "orc", "json", "csv"])
def test_write_read_round_trip(spark, tmp_path, data_format):
    df = create_local_dataframe(
        spark,
        [(1, ' a,"b"\nc\\ ', 0.1), (2, None, None)],
        "id bigint, text string, value double",
    )
    target = Location((tmp_path / "table").as_uri(), data_format)
    assert sorted(write_table(df, target).collect()) == df.collect()
    with pytest.raises(FileExistsError):
        write_table(df.limit(0), target)
    assert read_table(spark, target, multiLine=True).count() == 2


@pytest.mark.parametrize(
    ("data_format", "stored"), [("parquet", [0.0, 0.0]), ("csv", "[0.0,0.0]")]
)
def test_vectors_are_serialized_in_portable_format(
    spark, tmp_path, data_format, stored
):
    df = spark.range(1).select(to_dense_vector(["id", "id"]).alias("features"))
    assert (
        write_table(df, Location(str(tmp_path / "table"), data_format)).first().features
        == stored
    )


def test_write_fails_if_catalog_table_exists(spark):
    target = Location(catalog_name="three_numbers")
    write_table(spark.range(3), target)
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), target)
    assert read_table(spark, target).count() == 3


def test_csv_columns_are_matched_by_name_and_invalid_values_become_null(
    spark, tmp_path
):
    (tmp_path / "people.csv").write_text("YEARS,remark,Home Town\n41,x,Ayr\nn/a,y,\n")
    people_df = PEOPLE.read(spark, Location(str(tmp_path), "csv"))
    assert people_df.dtypes == list(PEOPLE.columns.items())
    assert list(map(tuple, people_df.collect())) == [
        (None, "Ayr", 41),
        (None, None, None),
    ]


@pytest.mark.parametrize("address", ["1 High Street", "1 High Street\nAyr, west"])
def test_infers_numeric_types_for_single_line_and_multiline_csv(
    spark, tmp_path, address
):
    (tmp_path / "people.csv").write_text(
        f'size,address,age\n1.5,"{address}",41\n-inf,none,52\n'
    )
    people_df = read_schemaless_table(spark, Location(str(tmp_path), "csv"))
    assert list(map(tuple, people_df.collect())) == [
        (1.5, address, 41),
        (float("-inf"), "none", 52),
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "people.csv").write_text("id,age\n1,41\n")
    with pytest.raises(ValueError, match="home_town"):
        PEOPLE.read(spark, Location(str(tmp_path), "csv"))


def test_csv_read_uses_per_file_headers_and_counts_malformed_rows(
    spark, tmp_path, any_size
):
    # The malformed rows are synthetic test data.
    files = [
        'id;age;home_town\n1;41;"Ayr; west"\n\nid;age;home_town\n8;too;many;fields\n9;few\n',
        '\ufeffAGE;"Id";remark;home town\r\n52;2;x;Ely\r\n',
        "id;home_town\n3;Rye",
        "id;age;home_town\n",
    ]
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(text)
    people_df, malformed_count = PEOPLE.read_counting(
        spark, Location(str(tmp_path), "csv", {"sep": ";"})
    )
    assert sorted(people_df.collect()) == [
        (1, "Ayr; west", 41),
        (2, "Ely", 52),
        (3, "Rye", None),
    ]
    assert malformed_count == 2


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    (tmp_path / "people.csv").write_text(
        "age,home_town,id\n" + "".join(f"7,Ayr,{i}\n" for i in range(5000))
    )
    people_df = PEOPLE.read(spark, Location(str(tmp_path), "csv"))
    assert people_df.rdd.getNumPartitions() > 4
    assert sorted(people_df.collect()) == [(i, "Ayr", 7) for i in range(5000)]


def test_low_cardinality_partitioned_write_avoids_sort(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "if(id % 2 = 0, 'train', 'test') AS side")
    path = str(tmp_path / "sides")
    written_df = write_table(df, Location(path), partition_by=["side"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert sorted(written_df.collect()) == df.collect()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
