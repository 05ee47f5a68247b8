"""Byte-level BPE encoding and decoding, with the same results as the tokenizers library.

Each task pre-tokenizes its texts and merges all uncached pieces in bulk, in rank order, using an index of pair
occurrences. No shuffle is needed. The tokenizers library is used only for its pre-tokenization pattern, so that
both implementations classify the same characters as letters, whichever Unicode version the library supports.
"""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.llm.arrays import (
    map_text_column,
    chunk_ranges,
    flatten_strings,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from fitloom.llm.pair_index import MergeRules, apply_merges
from fitloom.llm.word_cache import LOOKUP_BYTES, WordCache, broadcast_encoder

# Uncached words are merged in chunks of about this many bytes, which bounds the size of the pair index.
INDEX_BYTES = 2**20


class BytePairCodec:
    """Byte-level BPE encoder and decoder. Loads the vocabulary, merges and special tokens from tokenizer JSON."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self._merges = MergeRules(
            [
                tuple(map(vocabulary.get, (left, right, left + right)))
                for left, right in rules
            ]
        )
        self._byte_ids = np.array([vocabulary[char] for char in alphabet])
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = WordCache(self._encode_words, self._special_ids)

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings map to their ids."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        is_known = (flat_ids >= 0) & (flat_ids < unknown_id)
        data, offsets = flatten_strings(
            self._spellings.take(np.where(is_known, flat_ids, unknown_id))
        )
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(bounds)
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = chunk_ranges(flatten_strings(words)[1], INDEX_BYTES)
        return pa.concat_arrays(
            [self._merge_words(words[start:stop]) for start, stop in chunks]
        )

    def _merge_words(self, words: pa.Array) -> pa.ListArray:
        lengths, word_starts, special_pieces = [], [], {}
        for word in words.to_numpy(zero_copy_only=False):
            word_starts.append(len(lengths))
            for part in self._special_pattern.split(word):
                if part in self._special_ids:
                    special_pieces[len(lengths)] = self._special_ids[part]
                    lengths.append(len(part.encode()))
                else:
                    lengths += [
                        len(piece) for piece, _ in self._splitter.pre_tokenize_str(part)
                    ]

        symbols = self._byte_ids[flatten_strings(words)[0]]
        piece_offsets = lengths_to_offsets(lengths)
        for piece, special_id in special_pieces.items():
            symbols[piece_offsets[piece] : piece_offsets[piece + 1]] = -1
            symbols[piece_offsets[piece]], lengths[piece] = special_id, 1
        ids, offsets = apply_merges(
            self._merges, symbols[symbols >= 0], lengths_to_offsets(lengths)
        )
        return to_list_array(ids, offsets[[*word_starts, len(lengths)]])


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, columns: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return ``columns`` and the token ``ids`` of each row, preserving row order. Null or empty text yields no ids."""
    codec_bc = broadcast_encoder(docs.sparkSession, codec)
    texts = docs.select(*columns, "text")
    return map_text_column(
        texts,
        lambda chunk: [codec_bc.value.encode(chunk)],
        "ids array<int>",
        LOOKUP_BYTES,
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``. A null or empty list decodes to empty text."""
    codec_bc = broadcast_encoder(encoded.sparkSession, codec)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
            for start, stop in chunk_ranges(lengths_to_offsets(lengths), INDEX_BYTES):
                yield codec_bc.value.decode(ids[start:stop])

    return encoded.select("doc_id", decode("ids").alias("text"))


def compute_round_trip_digests(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode every row in one pass, producing audit digests that are far smaller than the token ids.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    codec_bc = broadcast_encoder(docs.sparkSession, codec)

    def compute_digests(texts: pa.Array) -> list:
        encoded = codec_bc.value.encode(texts)
        ids, offsets = flatten_lists(encoded)
        decoded = flatten_strings(codec_bc.value.decode(encoded))
        return [
            np.diff(offsets),
            _sha256(ids.astype("<u4"), offsets),
            _sha256(*decoded),
        ]

    output_ddl = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_text_column(
        docs.select("doc_id", "text"), compute_digests, output_ddl, LOOKUP_BYTES
    )


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(values[start:stop]).hexdigest()
            for start, stop in pairwise(offsets.tolist())
        ]
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping. Visible characters map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
