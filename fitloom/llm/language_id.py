"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of windows. At inference, tasks split each full text into windows, run
the windows in batches, and average the per-byte probabilities. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, pmod, substr, when

from fitloom.functions.evaluation import bind
from fitloom.llm.adam import minimise
from fitloom.llm.arrays import (
    map_text_column,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
)
from fitloom.llm.documents import text_or_empty
from fitloom.llm.gru import PADDING_ID, ByteGru
from fitloom.llm.sampling import stratified_sample

UNDETERMINED = "und"

# Large enough to amortise numpy's overhead, and small enough for one time step to fit in a core's cache.
_BATCH_WINDOWS = 512


@dataclass(frozen=True)
class LanguageSettings:
    """Network size and training hyperparameters.

    Training samples about ``documents_per_language`` documents per language, up to ``max_documents`` in total. Each
    contributes ``windows_per_document`` windows from anywhere in its text. Increase ``units`` and ``steps`` for more
    languages or closely related ones.
    """

    units: int = 8
    window_bytes: int = 64
    documents_per_language: int = 1000
    max_documents: int = 50_000
    windows_per_document: int = 8
    steps: int = 300
    batch_windows: int = 96
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose output classes correspond to ``languages``."""

    languages: tuple[str, ...]
    network: ByteGru
    window_bytes: int

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, byte_ids in _iter_window_batches(texts, self.window_bytes):
            np.add.at(totals, text_indices, self.network.label(byte_ids).sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def byte_labels(self, texts: pa.Array) -> pa.ListArray:
        """Return the index of the most probable language for each byte of each text."""
        labels = [
            self.network.label(byte_ids).argmax(axis=1).T[byte_ids.T != PADDING_ID]
            for _, byte_ids in _iter_window_batches(texts, self.window_bytes)
        ]
        return to_list_array(
            np.concatenate([[], *labels]).astype(np.int16), flatten_strings(texts)[1]
        )


def fit_language_model(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns. Sampling is hash-based, so training is deterministic.

    Rows with a null language or no letters are dropped, and duplicate rows count once. If no rows remain, the
    model predicts only ``und``.
    """
    sample = _sample_windows(labelled_df, settings).toArrow()
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(settings.seed)
    network = ByteGru.untrained(max(len(languages), 1), settings.units, rng)
    if len(languages) > 1:
        byte_ids = np.hstack(
            [
                ids
                for _, ids in _iter_window_batches(
                    sample["window"].combine_chunks(), settings.window_bytes
                )
            ]
        )
        sample_weights = 1 / (len(languages) * np.bincount(labels)[labels])
        batches = iter(
            rng.choice(
                len(labels), (settings.steps, settings.batch_windows), p=sample_weights
            )
        )

        def compute_gradients() -> dict[str, np.ndarray]:
            batch = next(batches)
            return network.gradients(byte_ids[:, batch], labels[batch])

        minimise(network.parameters, compute_gradients, settings.steps, rate=0.03)
    return LanguageModel(
        tuple(languages) or (UNDETERMINED,), network, settings.window_bytes
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, its most probable language as ``lang_pred``, and that probability as ``score``.

    Predictions depend only on the text, so duplicate rows get the same result. Ties go to the first language in code
    point order. Text that is null or has no letters is labelled ``und`` with a score of 0.
    """

    def predict_batch(texts: pa.Array) -> list:
        probabilities = model.pooled(texts)
        return [
            pa.array(model.languages).take(probabilities.argmax(axis=1)),
            probabilities.max(axis=1),
        ]

    texts = docs.select("doc_id", _has_letter().alias("has_letter"), "text")
    predictions = map_text_column(
        texts, predict_batch, "language string, probability double", piece_bytes=2**21
    )
    is_determined = col("has_letter") & lit(model.languages != (UNDETERMINED,))
    return predictions.select(
        "doc_id",
        when(is_determined, col("language")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_determined, col("probability")).otherwise(0.0).alias("score"),
    )


def predict_byte_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and per-byte ``labels`` that index ``model.languages``. Useful for mixed-language text."""
    texts = docs.select("doc_id", "text")
    return map_text_column(
        texts, lambda chunk: [model.byte_labels(chunk)], "labels array<short>"
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_windows(labelled_df: DataFrame, settings: LanguageSettings) -> DataFrame:
    width = settings.window_bytes

    def extract_windows(data: Column) -> Column:
        num_offsets = greatest(F.length(data) - width + 1, lit(1))
        starts = (
            pmod(F.hash("place", lit(i)), num_offsets)
            for i in range(settings.windows_per_document)
        )
        return array(*(substr(data, start + 1, lit(width)) for start in starts))

    valid_df = labelled_df.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    sample_df = stratified_sample(
        valid_df, settings.documents_per_language, "lang", settings.seed
    )
    windows_df = sample_df.select(
        "lang",
        "place",
        bind(col("text").cast("binary"), extract_windows).alias("windows"),
    )
    limited_df = windows_df.orderBy("place", "lang").limit(settings.max_documents)
    return limited_df.select("lang", explode("windows").alias("window"))


def _iter_window_batches(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into padded windows and yield batches of text indices and byte IDs shaped (step, window)."""
    data, offsets = flatten_strings(texts)
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // width))
    byte_ids = np.full((window_offsets[-1], width), PADDING_ID, np.int16)
    for first_window, start, length in zip(
        window_offsets.tolist(), offsets.tolist(), lengths.tolist()
    ):
        byte_ids.reshape(-1)[first_window * width : first_window * width + length] = (
            data[start : start + length]
        )
    text_indices = parent_indices(window_offsets)
    for start in range(0, len(byte_ids), _BATCH_WINDOWS):
        batch = slice(start, start + _BATCH_WINDOWS)
        yield text_indices[batch], byte_ids[batch].T.astype(np.intp, order="C")
