"""Spark SQL expressions that count words, symbols, repetition and character classes in a text."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fitloom.functions.evaluation import bind
from fitloom.llm.documents import lines, normalise_whitespace

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lowercase and caseless letters, combining marks and whitespace, which make up nearly all ordinary prose.
_LOWER_OR_SPACE_PATTERN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Java regexes match explicitly listed characters with a bitset, which is much faster than ranges and properties.
_ASCII_LOWER_OR_SPACE_PATTERN = f"[{string.ascii_lowercase} ]+"
# Less frequent character classes: uppercase letters, digits and sentence punctuation.
_RARE_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¿¡…。、，；：！？،؟।""",
)

# Lowercase, whitespace, the rare classes, and everything else.
NUM_CHARACTER_CLASSES = 3 + len(_RARE_CLASSES)

WINDOW_WORDS = 3


def word_char_count(text: Column) -> Column:
    """Count the non-whitespace code points."""
    return length(replace(normalise_whitespace(text), lit(" "))).cast("long")


def symbol_count(text: Column) -> Column:
    return regexp_count(text, lit(SYMBOL_PATTERN)).cast("long")


def duplicate_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    nonblank_lines = F.filter(lines(text), lambda line: line.rlike(r"\S"))
    return bind(
        nonblank_lines, lambda values: size(values) - size(array_distinct(values))
    ).cast("long")


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once in the text.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) rather than O(n^2). Trigrams are first sorted
    as packed (hash, position) integers; only those that share a hash are then compared word by word.
    """

    def pack_ngram(word: Column, position: Column) -> Column:
        next_words = (
            get(words, position + offset) for offset in range(1, WINDOW_WORDS)
        )
        return shiftleft(xxhash64(word, *next_words), 32) + position

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = concat_ws(
            " ", *(get(words, position + offset) for offset in range(WINDOW_WORDS))
        )
        return struct(ngram.alias("words"), position.alias("place"))

    candidates = _find_duplicates_by_key(
        transform(words, pack_ngram), lambda packed: shiftright(packed, 32)
    )
    starts = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )["place"]
    covered = transform(
        starts, lambda start: array(*(start + offset for offset in range(WINDOW_WORDS)))
    )
    return size(array_distinct(flatten(covered))).cast("long")


def character_histogram(text: Column, word_chars: Column) -> Column:
    """Count lowercase letters, whitespace, uppercase letters, digits, sentence punctuation and all other characters."""

    def count_classes(remaining: Column) -> Column:
        rare_counts = [
            length(regexp_replace(remaining, f"[^{char_class}]+", ""))
            for char_class in _RARE_CLASSES
        ]
        other_count = length(
            regexp_replace(remaining, f"[{''.join(_RARE_CLASSES)}]+", "")
        )
        return array(
            word_chars - length(remaining),
            length(text) - word_chars,
            *rare_counts,
            other_count,
        )

    return bind(
        regexp_replace(
            regexp_replace(text, _ASCII_LOWER_OR_SPACE_PATTERN, ""),
            _LOWER_OR_SPACE_PATTERN,
            "",
        ),
        count_classes,
    )


def word_histogram(words: Column, vocabulary: Column) -> Column:
    """Return the count of each word in a small vocabulary, followed by the out-of-vocabulary count."""

    def count_words(word_ids: Column) -> Column:
        counts = transform(
            vocabulary,
            lambda _, i: size(word_ids) - size(array_remove(word_ids, i + 1)),
        )
        return array_append(counts, size(words) - size(word_ids))

    word_ids = transform(
        words, lambda word: array_position(vocabulary, word).cast("int")
    )
    return bind(array_remove(word_ids, 0), count_words)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values whose key occurs more than once. The key must be the leading part of their sort order."""

    def filter_duplicates(ordered: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return (key(value) == key(get(ordered, index - 1))) | (
                key(value) == key(get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return bind(sort_array(values), filter_duplicates)
