"""Word-level tokenization cache. Most words in a corpus repeat, so tokenizing each only once saves most of the work."""

import os
import pickle
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from fitloom.llm.arrays import (
    flatten_strings,
    flatten_lists,
    is_space,
    to_list_array,
    to_string_array,
)

# Bytes of text per cache lookup batch.
LOOKUP_BYTES = 6 * 2**20

# Per-process cache limits. Exceeding either one evicts the least frequently used half of the entries.
CACHED_WORDS = 800_000
MAX_CACHE_BYTES = 40 * 2**20

# Maximum tokenizer file size, since the tokenizer is broadcast.
MAX_TOKENIZER_BYTES = 2**26

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_PUNCTUATION_BYTES = b".,;:!?"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return path.read_text(encoding="utf-8")


def broadcast_encoder(spark: SparkSession, encoder: object) -> Broadcast:
    """Broadcast an encoder together with its code. Each Python worker reuses one copy, including its word cache."""
    return spark.sparkContext.broadcast(_PickleByValue(encoder))


class WordCache:
    """Encodes texts using cached token ids per word. The tokenizer must always split at the cache's word boundaries.

    Texts are split before the last space preceding a word, and between an ASCII letter and a punctuation mark. They
    are never split before a possible special token, since a tokenizer treats the preceding text as ending there.
    Set ``folds`` if the tokenizer normalises case and whitespace, so such variants of ASCII-letter words share an entry.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        special_tokens: Iterable[str],
        folds: bool = False,
    ) -> None:
        special_bytes = [token.encode() for token in special_tokens]
        self._encode_words = encode_words
        self._folds = folds and not any(token.isalpha() for token in special_bytes)
        self._starts_word = ~_byte_lookup_table(
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_bytes)]
        )
        self._is_mark = _byte_lookup_table(_PUNCTUATION_BYTES)
        self._is_letter = _byte_lookup_table(string.ascii_letters.encode())
        if any(
            self._cuts(np.frombuffer(token, np.uint8)).any() for token in special_bytes
        ):
            raise ValueError(
                "special tokens of several words cannot be encoded word by word"
            )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, offsets = flatten_strings(texts)
        is_boundary = self._cuts(data)
        # The byte after a text's last byte belongs to the next text, so it must not trigger a split.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_string_array(data, boundaries).dictionary_encode()
        unique_words = words.dictionary
        indices = words.indices
        if self._folds:
            trimmed = pc.ascii_trim_whitespace(unique_words)
            normalised = pc.if_else(
                pc.ascii_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed
            ).dictionary_encode()
            unique_words = normalised.dictionary
            indices = normalised.indices.take(indices)
        ids, word_offsets = flatten_lists(self._ids_of(unique_words).take(indices))
        return to_list_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(data[1:-1] <= max(_PUNCTUATION_BYTES)) + 1
        before = data[positions - 1]
        current = data[positions]
        after = data[positions + 1]
        is_boundary[positions] = (is_space(current) & self._starts_word[after]) | (
            self._is_mark[current] & self._is_letter[before]
        )
        return is_boundary

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller set of requested words and probe it with the cached words.
        query_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        while (
            len(self._words) > CACHED_WORDS
            or self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            top_indices = np.sort(np.argsort(-self._uses)[: len(self._words) // 2])
            self._words, self._ids, self._uses = (
                self._words.take(top_indices),
                self._ids.take(top_indices),
                self._uses[top_indices] * 0.9,
            )
        return ids


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
