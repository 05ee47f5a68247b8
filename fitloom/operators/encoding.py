"""Encode categorical and numeric columns as feature vectors.

A categorical column with k categories produces k - 1 one-hot slots, most frequent first. Its least frequent
category, nulls and unseen values are encoded as all zeros. The numeric columns follow, one slot each.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, inline, lit

from fitloom.frames import create_local_dataframe
from fitloom.functions.sql_text import (
    array_literal,
    column,
    double_literal,
    quote_name,
    sum_sql,
    text_literal,
)
from fitloom.functions.vectors import to_numeric_array
from fitloom.operators.vocabulary import ENTRIES_SCHEMA, Vocabulary
from fitloom.settings import DENSE_SLOTS


class FeatureEncoder(Estimator):
    """Fits a :class:`FeatureEncoding` in one pass. Can be used as an MLlib ``Pipeline`` stage."""

    def __init__(
        self,
        categorical: Sequence[str],
        numeric: Sequence[str],
        output: str = "features",
    ):
        super().__init__()
        self.categorical = list(categorical)
        self.numeric = list(numeric)
        self.output = output

    def _fit(self, dataset: DataFrame) -> "FeatureEncoding":
        vocabulary = Vocabulary.learn(dataset, self.categorical)
        return FeatureEncoding(vocabulary, self.categorical, self.numeric, self.output)


class FeatureEncoding(Model, MLWritable, MLReadable):
    """A fitted mapping of columns to vector slots. ``transform`` adds MLlib vectors; other formats are plain arrays."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        categorical: Sequence[str],
        numeric: Sequence[str],
        output: str = "features",
    ):
        super().__init__()
        self.vocabulary, self.output = vocabulary, output
        self.categorical = list(categorical)
        self.numeric = list(numeric)
        widths = [max(vocabulary.sizes[name] - 1, 0) for name in categorical] + [
            1
        ] * len(numeric)
        offsets = [0, *accumulate(widths)]
        self.spans = dict(
            zip([*categorical, *numeric], map(range, offsets, offsets[1:]))
        )
        self.slot_count = offsets[-1]
        self._indexes = {name: f"_index_{i}" for i, name in enumerate(categorical)}

    @classmethod
    def of_numbers(
        cls, spark: SparkSession, numeric: Sequence[str]
    ) -> "FeatureEncoding":
        """The encoding of number columns alone, for which there is nothing to learn."""
        return cls(Vocabulary.empty(spark), [], numeric)

    @property
    def is_wide(self) -> bool:
        """Whether there are too many slots for a dense representation."""
        return self.slot_count > DENSE_SLOTS.of(self.vocabulary.entries.sparkSession)

    def with_arrays(self, df: DataFrame, unseen: str | None = None) -> DataFrame:
        """Add the features as ``array<double>`` and, as ``unseen``, how many of the texts have no index."""
        one_hot = [expr(self._one_hot_sql(name)) for name in self._slotted_indexes()]
        new_cols = {self.output: concat(*one_hot, to_numeric_array(self.numeric))}
        if unseen:
            new_cols[unseen] = expr(
                sum_sql([f"int({index} IS NULL)" for index in self._indexes.values()])
            )
        return self._with_columns(df, new_cols)

    def with_compact_form(
        self, df: DataFrame, hot_slots_col: str, numeric_col: str
    ) -> DataFrame:
        """Add two compact arrays: each categorical column's active slot (``slot_count`` if none) and the numeric values."""
        slots_sql = ", ".join(
            f"if({index} < {len(self.spans[name])}, {self.spans[name].start} + {index}, {self.slot_count})"
            for name, index in self._slotted_indexes().items()
        )
        dtypes = {data_type for name, data_type in df.dtypes if name in self.numeric}
        element_type = dtypes.pop() if dtypes in ({"int"}, {"float"}) else "double"
        new_cols = {
            hot_slots_col: expr(f"array({slots_sql})::array<int>"),
            numeric_col: to_numeric_array(self.numeric, element_type),
        }
        return self._with_columns(df, new_cols)

    def with_linear_values(
        self, df: DataFrame, models: Mapping[str, Sequence[float]]
    ) -> DataFrame:
        """Add a linear predictor column per model (slot weights, then the intercept) without building a vector."""
        return self._with_columns(
            df,
            {name: expr(self._linear_sql(weights)) for name, weights in models.items()},
        )

    def with_sparse_entries(
        self, df: DataFrame, slots_col: str = "slots", values_col: str = "slot_values"
    ) -> DataFrame:
        """Add the slot indices (ascending) and values of the non-zero entries. The cost is independent of vector size."""
        entries = [
            (
                f"{index} < {len(self.spans[name])}",
                f"{self.spans[name].start} + {index}",
                "1D",
            )
            for name, index in self._indexes.items()
        ] + [
            (
                f"{quote_name(name)} != 0",
                f"{self.spans[name].start}",
                f"double({quote_name(name)})",
            )
            for name in self.numeric
        ]
        slots_sql = ", ".join(
            f"if({condition}, array({slot}), array())" for condition, slot, _ in entries
        )
        values_sql = ", ".join(
            f"if({condition}, array({value}), array())"
            for condition, _, value in entries
        )
        new_cols = {
            slots_col: expr(f"concat({slots_sql})"),
            values_col: expr(f"concat({values_sql})"),
        }
        return self._with_columns(df, new_cols)

    def slots(self) -> DataFrame:
        """Return one row per slot: ``slot``, ``column_name`` and, for one-hot slots, ``category`` and ``frequency``."""
        entries_df = self.vocabulary.entries
        numeric_rows = [
            (self.spans[name].start, name, None, None) for name in self.numeric
        ]
        schema = "slot int, column_name string, category string, frequency bigint"
        cases = " ".join(
            f"WHEN column_name = {text_literal(name)} AND category_index < {len(self.spans[name])}"
            f" THEN {self.spans[name].start} + category_index"
            for name in self.categorical
        )
        slot_sql = f"CASE {cases} END" if cases else "int(NULL)"
        one_hot_df = entries_df.selectExpr(
            f"{slot_sql} AS slot", "column_name", "category", "frequency"
        )
        return one_hot_df.filter("slot IS NOT NULL").unionByName(
            create_local_dataframe(entries_df.sparkSession, numeric_rows, schema)
        )

    def slot_usage(self, df: DataFrame) -> DataFrame:
        """Return each slot with its ``nonzero_rows`` count. ``df`` must be the data this encoding was fitted on."""
        one_hot_df = (
            self.slots()
            .filter("category IS NOT NULL")
            .withColumnRenamed("frequency", "nonzero_rows")
        )
        count_exprs = (
            f"struct({self.spans[name].start}, {text_literal(name)}, string(NULL), count_if({quote_name(name)} != 0))"
            for name in self.numeric
        )
        numeric_counts_df = df.selectExpr(f"array({', '.join(count_exprs)}) AS counts")
        return (
            one_hot_df.union(numeric_counts_df.select(inline("counts")))
            if self.numeric
            else one_hot_df
        )

    def name_slots(self, df: DataFrame) -> DataFrame:
        """Add ``feature``, ``category`` and a readable ``term``, such as ``loan=no``, by joining on ``slot``.

        A null slot represents the intercept.
        """
        joined_df = df.join(self.slots().drop("frequency"), "slot", "left")
        feature = coalesce("column_name", lit("intercept"))
        term = concat_ws("=", feature, "category")
        return joined_df.withColumns({"feature": feature, "term": term}).drop(
            "column_name"
        )

    def write(self) -> MLWriter:
        return _EncodingWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EncodingReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.is_wide:
            return self._with_sparse_vectors(dataset)
        vector = array_to_vector(column(self.output))
        sized_vector = vector.alias(
            self.output, metadata={"ml_attr": {"num_attrs": self.slot_count}}
        )
        return self.with_arrays(dataset).withColumn(self.output, sized_vector)

    def _with_sparse_vectors(self, df: DataFrame) -> DataFrame:
        # Put the category counts in the metadata so OneHotEncoder does not have to scan the data.
        index_cols = {
            index: coalesce(index, lit(len(self.spans[name]))).alias(
                index,
                metadata={
                    "ml_attr": {
                        "type": "nominal",
                        "num_vals": len(self.spans[name]) + 1,
                    }
                },
            )
            for name, index in self._slotted_indexes().items()
        }
        numeric_cols = {
            f"_number_{i}": column(name).cast("double")
            for i, name in enumerate(self.numeric)
        }
        one_hot_cols = [f"{index}_block" for index in index_cols]
        stages = (
            [OneHotEncoder(inputCols=list(index_cols), outputCols=one_hot_cols)]
            if index_cols
            else []
        )
        stages.append(
            VectorAssembler(
                inputCols=[*one_hot_cols, *numeric_cols],
                outputCol="_vector",
                handleInvalid="keep",
            )
        )
        indexed_df = self.vocabulary.with_indexes(df, self._indexes).withColumns(
            {**index_cols, **numeric_cols}
        )
        encoded_df = (
            Pipeline(stages=stages)
            .fit(indexed_df)
            .transform(indexed_df)
            .withColumn(self.output, col("_vector"))
        )
        return encoded_df.drop(
            "_vector", *self._indexes.values(), *one_hot_cols, *numeric_cols
        )

    def _with_columns(self, df: DataFrame, new_cols: dict[str, Column]) -> DataFrame:
        """Add columns whose expressions may reference the temporary category index columns."""
        return (
            self.vocabulary.with_indexes(df, self._indexes)
            .withColumns(new_cols)
            .drop(*self._indexes.values())
        )

    def _slotted_indexes(self) -> dict[str, str]:
        return {
            name: index for name, index in self._indexes.items() if self.spans[name]
        }

    def _place_sql(self, name: str) -> str:
        """Build SQL for a category's offset within its column's slots. One past the last offset means no slot."""
        return f"coalesce({self._indexes[name]}, {len(self.spans[name])})"

    def _one_hot_sql(self, name: str) -> str:
        """Build SQL that reads a column's one-hot array from a constant, keeping generated code small at any width."""
        width = len(self.spans[name])
        if name in self.vocabulary.short_columns:
            patterns = [
                [int(slot == i) for slot in range(width)] for i in range(width + 1)
            ]
            return f"get({array_literal(patterns, 'array<array<double>>')}, {self._place_sql(name)})"
        zeros = f"array_repeat(0D, {width})"
        return f"slice(concat({zeros}, array(1D), {zeros}), {width + 1} - {self._place_sql(name)}, {width})"

    def _linear_sql(self, weights: Sequence[float]) -> str:
        categorical_terms = [
            f"get({array_literal([*(weights[slot] for slot in self.spans[name]), 0.0])}, {self._place_sql(name)})"
            for name in self._slotted_indexes()
        ]
        numeric_terms = [
            f"{double_literal(weights[self.spans[name].start])} * {quote_name(name)}"
            for name in self.numeric
        ]
        return sum_sql(
            [double_literal(weights[-1]), *categorical_terms, *numeric_terms]
        )


class _EncodingWriter(MLWriter):
    def __init__(self, encoding: FeatureEncoding):
        super().__init__()
        self.encoding = encoding

    def saveImpl(self, path: str) -> None:
        encoding = self.encoding
        metadata = {
            "class": f"{FeatureEncoding.__module__}.{FeatureEncoding.__name__}",
            "uid": encoding.uid,
            "categorical": encoding.categorical,
            "numeric": encoding.numeric,
            "output": encoding.output,
        }
        encoding.vocabulary.entries.write.parquet(f"{path}/categories")
        # Write the metadata last so that a partially saved encoding cannot be loaded.
        create_local_dataframe(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        ).write.text(f"{path}/metadata")


class _EncodingReader(MLReader):
    def load(self, path: str) -> FeatureEncoding:
        spark = self.sparkSession
        metadata = json.loads(spark.read.text(f"{path}/metadata").first().value)
        entries_df = spark.read.schema(ENTRIES_SCHEMA).parquet(f"{path}/categories")
        vocabulary = Vocabulary.from_entries(entries_df, metadata["categorical"])
        return FeatureEncoding(
            vocabulary, metadata["categorical"], metadata["numeric"], metadata["output"]
        )
