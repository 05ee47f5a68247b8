"""Helpers for selecting columns by type or position, casting them, and dropping rows with nulls."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from fitloom.functions.sql_text import column, quote_name

_FLOAT_TYPES = ("float", "double")
_INFERENCE_SAMPLE_ROWS = 100


@dataclass(frozen=True)
class ColumnRoles:
    """The modelling role of each column, in schema order.

    A role is ``label``, ``dropped``, ``categorical``, ``numeric``, or ``ignored`` for types such as dates
    that are neither string nor numeric.
    """

    by_column: dict[str, str]

    @classmethod
    def of(
        cls,
        schema: StructType,
        label_col: str | None = None,
        drop: Collection[str] = (),
    ) -> "ColumnRoles":
        """Infer roles from the schema. As in Spark, names are case-insensitive and unknown ``drop`` names are ignored."""
        drop_cols = {name.lower() for name in drop}
        roles = {}
        for field in schema:
            if label_col is not None and field.name.lower() == label_col.lower():
                roles[field.name] = "label"
            elif field.name.lower() in drop_cols:
                roles[field.name] = "dropped"
            elif isinstance(field.dataType, StringType):
                roles[field.name] = "categorical"
            else:
                roles[field.name] = (
                    "numeric" if isinstance(field.dataType, NumericType) else "ignored"
                )
        if label_col is not None and "label" not in roles.values():
            raise ValueError(
                f"no label column {label_col!r} among {', '.join(schema.names)}"
            )
        return cls(roles)

    def named(self, role: str) -> list[str]:
        """Return the names of the columns with the given role."""
        return [
            name for name, column_role in self.by_column.items() if column_role == role
        ]

    @property
    def categorical(self) -> list[str]:
        return self.named("categorical")

    @property
    def numeric(self) -> list[str]:
        return self.named("numeric")

    @property
    def features(self) -> list[str]:
        """The categorical and numeric columns, in schema order."""
        return [
            name
            for name, role in self.by_column.items()
            if role in ("categorical", "numeric")
        ]


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return all columns except the first and last, assuming the column order is key, features, label."""
    return df.columns[1:-1]


def cast_columns(df: DataFrame, cols: Collection[str], data_type: str) -> DataFrame:
    """Cast the columns in one projection. A value that cannot be cast becomes null."""
    # Casts between float types cannot fail, and a plain cast generates much less code than try_cast.
    safe_types = _FLOAT_TYPES if data_type in _FLOAT_TYPES else ()

    def build_cast_sql(name: str, source_type: str) -> str:
        return f"{'cast' if source_type in safe_types else 'try_cast'}({quote_name(name)} AS {data_type}) AS {quote_name(name)}"

    return df.selectExpr(
        *(
            build_cast_sql(name, dtype) if name in cols else quote_name(name)
            for name, dtype in df.dtypes
        )
    )


def find_numeric_string_columns(df: DataFrame) -> list[str]:
    """Return the string columns whose non-null values can all be cast to double.

    The first rows are checked to rule out non-numeric columns early. A full scan runs only if candidates remain.
    """
    candidates = [name for name, data_type in df.dtypes if data_type == "string"]
    for scan_df in (df.limit(_INFERENCE_SAMPLE_ROWS), df):
        if candidates:
            invalid_counts = (
                F.count(column(name)) - F.count(column(name).try_cast("double"))
                for name in candidates
            )
            candidates = [
                name
                for name, count in zip(candidates, scan_df.agg(*invalid_counts).first())
                if not count
            ]
    return candidates


def preview(
    df: DataFrame, key_col: str, cols: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the key and ``cols`` for the rows with the lowest keys. Unlike ``show``, this is stable across runs."""
    return (
        df.select(column(key_col), *map(column, cols))
        .orderBy(column(key_col))
        .limit(limit)
    )


def drop_nulls_via_view(
    df: DataFrame, view_name: str, required_cols: Sequence[str]
) -> DataFrame:
    """Register ``df`` as a temp view and select the rows with no nulls in ``required_cols``."""
    df.createOrReplaceTempView(quote_name(view_name))
    predicate = (
        " AND ".join(f"{quote_name(name)} IS NOT NULL" for name in required_cols)
        or "true"
    )
    return df.sparkSession.sql(
        f"SELECT * FROM {quote_name(view_name)} WHERE {predicate}"
    )
