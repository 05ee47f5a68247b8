"""Read and write tables in any format Spark supports. Writes never overwrite existing data."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, replace, to_json, when
from pyspark.sql.types import ArrayType, StructType

from fitloom.folders import new_output_path, path_exists
from fitloom.functions.sql_text import column
from fitloom.operators.columns import cast_columns, find_numeric_string_columns
from fitloom.sources.csv_files import read_csv_records

# RFC 4180 files with a header row and whitespace preserved. With Spark's built-in reader, a mismatched header
# fails the read instead of silently loading values into the wrong columns.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With any of these options, a CSV file cannot be read as lines of UTF-8 text.
_WHOLE_FILE_OPTIONS = {"multiline", "encoding", "charset"}

STREAM_BYTES_PER_CORE = 256 * 2**20

# Maximum partition directories a task writes to concurrently. Beyond this, it falls back to sorting the remaining rows.
_MAX_CONCURRENT_WRITERS = 8
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Location:
    """A table location: a path on any Hadoop file system, a catalog name, or connector options."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    catalog_name: str | None = None

    def all_options(self, **csv_defaults: object) -> dict[str, object]:
        """Merge the format's defaults with the caller's options, which take precedence."""
        defaults = {**CSV_OPTIONS, **csv_defaults} if self.format == "csv" else {}
        return {**defaults, **self.options}


def new_location(spark: SparkSession, name: str) -> Location:
    """Return an unused location for a Parquet table in the shared directory."""
    return Location(new_output_path(spark, name))


def read_table(
    spark: SparkSession,
    source: Location,
    schema: StructType | str | None = None,
    **csv_defaults: object,
) -> DataFrame:
    """Read a table. CSV columns are strings unless ``schema`` or ``inferSchema=True`` is given."""
    reader = spark.read.options(**source.all_options(**csv_defaults))
    if source.catalog_name:
        return reader.table(source.catalog_name)
    return reader.load(source.path, source.format, schema)


def read_schemaless_table(
    spark: SparkSession, source: Location, infer_types: bool = True
) -> DataFrame:
    """Read a table with no declared schema.

    CSV files are checked for quoted line breaks unless the ``multiLine`` option is given, and their types are
    inferred from all values. Spark infers columns containing Python-style ``inf`` or ``nan`` as strings.
    These are cast to double so that models do not treat each distinct value as a category.
    """
    if source.format != "csv" or source.catalog_name:
        return read_table(spark, source)
    df = read_table(
        spark,
        source,
        inferSchema=infer_types,
        multiLine=_has_multiline_records(spark, source),
    )
    return (
        cast_columns(df, find_numeric_string_columns(df), "double")
        if infer_types
        else df
    )


def require_target_absent(spark: SparkSession, target: Location) -> None:
    """Fail fast if the target exists, before any expensive training. The check is repeated at write time."""
    if target.catalog_name and spark.catalog.tableExists(target.catalog_name):
        raise FileExistsError(f"table {target.catalog_name} already exists")
    if target.path and path_exists(spark, target.path):
        raise FileExistsError(f"{target.path} already exists")


def write_table(
    df: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. If the target exists, raise an error and leave it unchanged.

    Vectors are stored as arrays for compatibility with other engines; in CSV, arrays are serialized as JSON.
    """
    spark = df.sparkSession
    require_target_absent(spark, target)
    df = vectors_to_arrays(df)
    if target.format == "csv":
        array_cols = [
            item.name for item in df.schema if isinstance(item.dataType, ArrayType)
        ]
        df = df.withColumns({name: to_json(column(name)) for name in array_cols})
    writer = (
        df.write.format(target.format)
        .options(**target.all_options())
        .mode("errorifexists")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _enable_concurrent_writers(spark) if partition_by else nullcontext():
        if target.catalog_name:
            writer.saveAsTable(
                target.catalog_name, **({"path": target.path} if target.path else {})
            )
        else:
            writer.save(target.path)
    return read_table(spark, target, df.schema if target.path else None, multiLine=True)


def vectors_to_arrays(df: DataFrame) -> DataFrame:
    """Turn every vector column into ``array<double>``. A null stays null."""
    vector_cols = {
        item.name: column(item.name)
        for item in df.schema
        if isinstance(item.dataType, VectorUDT)
    }
    return df.withColumns(
        {
            name: when(col.isNotNull(), vector_to_array(col))
            for name, col in vector_cols.items()
        }
    )


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, stored as ``<name>.parquet`` in a data directory.

    ``aliases`` maps alternative column names to the declared ones, ``optional`` lists the columns that an
    export may omit, and ``multi_line`` indicates whether its CSV records can span lines.
    """

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: Sequence[str] = ()
    multi_line: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def columns_of_type(self, data_type: str) -> tuple[str, ...]:
        return tuple(
            name
            for name, declared_type in self.columns.items()
            if declared_type == data_type
        )

    def location(self, data_dir: str) -> Location:
        """Return the table's location under ``data_dir``."""
        return Location(f"{data_dir}/{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from ``data_dir``."""
        return read_table(spark, self.location(data_dir), self.schema)

    def read(self, spark: SparkSession, source: Location) -> DataFrame:
        """Read any source, such as CSV files with headers, and conform it to the declared schema.

        Columns are matched by name, ignoring case and punctuation, using each CSV file's own header.
        Values that cannot be cast become null. No schema inference pass is needed.
        """
        return self.read_counting(spark, source)[0]

    def read_counting(
        self, spark: SparkSession, source: Location
    ) -> tuple[DataFrame, int]:
        """Return the result of :meth:`read` and the number of CSV lines dropped for a field count mismatch."""
        options = {name.lower() for name in source.options}
        if (
            source.format != "csv"
            or source.catalog_name
            or self.multi_line
            or options & _WHOLE_FILE_OPTIONS
        ):
            df, malformed_count = (
                read_table(spark, source, multiLine=self.multi_line),
                0,
            )
            source_cols = {
                self._declared_name(name): column(name) for name in df.columns
            }
        else:
            declared_cols = list(self.columns)
            lines, names = read_csv_records(
                spark,
                source.path,
                source.all_options(),
                declared_cols,
                self._declared_name,
            )
            df, malformed_count = (
                lines.filter("texts IS NOT NULL"),
                lines.filter("texts IS NULL").count(),
            )
            source_cols = {
                name: F.col("texts")[index]
                for index, name in enumerate(self.columns)
                if name in names
            }
        missing = [
            name
            for name in self.columns
            if name not in source_cols and name not in self.optional
        ]
        if missing:
            raise ValueError(
                f"input for {self.name} lacks the columns {', '.join(missing)}"
            )
        typed = [
            source_cols.get(name, lit(None)).try_cast(dtype).alias(name)
            for name, dtype in self.columns.items()
        ]
        return df.select(typed), malformed_count

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's files. Micro-batch size scales with core count unless ``files_per_batch`` is set."""
        # By default, Spark skips late-arriving files with a timestamp more than a week older than the newest file's.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            cores = spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * STREAM_BYTES_PER_CORE)
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")

    def _declared_name(self, header: str) -> str:
        name = re.sub(r"[\W_]+", "_", header.lower()).strip("_")
        return self.aliases.get(name, name)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already configures them.

    By default, a task keeps only one file open, so it must first sort all its rows by output partition.
    """
    if spark.conf.get(_CONCURRENT_WRITERS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_CONCURRENT_WRITERS_SETTING, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_CONCURRENT_WRITERS_SETTING)


def _has_multiline_records(spark: SparkSession, source: Location) -> bool:
    """Return the ``multiLine`` option if set, otherwise whether any line ends inside a quoted field.

    Multiline files are not splittable, so this mode is not enabled by default.
    """
    options = {name.lower(): value for name, value in source.options.items()}
    if "multiline" in options:
        return str(options["multiline"]).lower() == "true"
    line = F.col("value")
    quote_count = length(line) - length(replace(line, lit(options.get("quote", '"'))))
    return (
        not spark.read.load(source.path, "text", **options)
        .filter(quote_count % 2 == 1)
        .isEmpty()
    )
