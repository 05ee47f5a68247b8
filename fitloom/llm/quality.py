"""Document quality filtering based on distribution divergence, using only Spark SQL functions.

Two base rules reject texts that are too short or too repetitive. The remaining texts are compared with their
language's reference profile on character classes, which detects all-caps text and symbol noise, and on the most
common words, which detects keyword lists and gibberish. Both comparisons use the Jensen-Shannon distance.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    desc,
    explode_outer,
    floor,
    inline,
    length,
    lit,
    log2,
    median,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from fitloom.frames import materialize
from fitloom.functions.evaluation import bind, evaluate_once
from fitloom.llm import text_measures as measures
from fitloom.llm.documents import array_sum, document_struct, text_or_empty, words
from fitloom.llm.scratch import stored
from fitloom.operators.lookup import join_lookup
from fitloom.operators.ranking import get_top_n_per_group

# Total weight per document, split evenly across its words. Integer weights make sums independent of order.
_DOCUMENT_WEIGHT = 2**24


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Distances range from 0 (identical distributions) to 1 (disjoint)."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.3
    # Shorter texts skip the comparison because their distributions cannot be estimated reliably.
    min_compared_characters: int = 200
    min_compared_words: int = 50
    # Language profiles fitted on fewer words than this are ignored.
    min_reference_words: int = 2000


def fit_language_profiles(
    docs: DataFrame, vocab_size: int = 16, max_word_length: int = 4
) -> DataFrame:
    """Fit a reference profile for each ``lang`` from all its documents, excluding null languages.

    Returns ``lang``, ``n_words``, ``usual_characters``, ``vocabulary`` and ``usual_words`` (the vocabulary weights,
    followed by the out-of-vocabulary weight). Character classes use the median per-document frequency and words
    use the mean, so a few very large low-quality texts have little effect on either. The vocabulary approximates
    the language's function words using the most frequent short words, with ties broken by code point.
    """
    text, word = col("text"), col("word")
    texts = docs.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    char_counts = bind(
        measures.word_char_count(text),
        lambda word_chars: measures.character_histogram(text, word_chars),
    )
    # Round to reduce cardinality, so that exact medians can be computed from small partial aggregates.
    medians = array(
        *(
            median(F.round(col("shares")[i], 3))
            for i in range(measures.NUM_CHARACTER_CLASSES)
        )
    )
    char_frequencies = texts.select(
        "lang", evaluate_once(bind(char_counts, _normalise_counts)).alias("shares")
    )
    char_profiles = char_frequencies.groupBy("lang").agg(
        medians.alias("usual_characters")
    )

    short_word = when(length(word) <= max_word_length, word).alias("word")
    tokenized = texts.select("lang", evaluate_once(words(text)).alias("words"))
    weighted = tokenized.withColumn(
        "weight", floor(try_divide(lit(_DOCUMENT_WEIGHT), size("words")))
    )
    by_word = weighted.select(
        "lang", "weight", explode_outer("words").alias("word")
    ).groupBy("lang", short_word)
    word_counts = materialize(
        by_word.agg(F.count("weight").alias("count"), F.sum("weight").alias("weight"))
    )
    top_words = get_top_n_per_group(
        word_counts.filter(word.isNotNull()), "lang", [desc("weight"), word], vocab_size
    )
    vocabs = top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("place", word, "weight"))).alias("top")
    )
    lang_totals = word_counts.groupBy("lang").agg(
        F.sum("count").alias("n_words"), F.sum("weight").alias("weight")
    )

    word_weights = array_append(
        "top.weight", col("weight") - array_sum(col("top.weight"))
    )
    profiles = (
        char_profiles.join(lang_totals, "lang")
        .join(vocabs, "lang")
        .select(
            "lang",
            "n_words",
            "usual_characters",
            col("top.word").alias("vocabulary"),
            word_weights.alias("usual_words"),
        )
    )
    return stored(profiles, "language-references")


def evaluate_quality(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and apply the rules to each row independently, so duplicates get the same result.

    Returns ``document`` (the input row), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``character_distance`` and ``word_distance``.

    If a text is too short to compare, the distance is null and does not cause rejection. Documents whose language
    is null or has no profile are compared on characters only, against the pooled profile of all languages. Null
    or empty texts have zero counts and fail the base rules.
    """
    valid_profiles = profiles.filter(col("n_words") >= rules.min_reference_words).drop(
        "n_words"
    )
    text = col("text")
    doc_words = col("words")
    n_words = col("n_words")
    df = join_lookup(
        docs.select(document_struct(), "lang", text_or_empty().alias("text")),
        valid_profiles,
        "lang",
    )
    df = df.withColumn(
        "usual_characters",
        coalesce("usual_characters", _pooled_histogram(valid_profiles)),
    )
    df = df.withColumns(
        {"words": words(text), "word_chars": measures.word_char_count(text)}
    )
    df = df.withColumn("n_words", size(doc_words).cast("long"))

    char_counts = measures.character_histogram(text, col("word_chars"))
    word_counts = measures.word_histogram(doc_words, col("vocabulary"))
    char_comparison = _compare_to_reference(
        char_counts, col("usual_characters"), rules.max_character_distance
    )
    word_comparison = _compare_to_reference(
        word_counts, col("usual_words"), rules.max_word_distance
    )
    metrics = struct(
        "n_words",
        "word_chars",
        measures.symbol_count(text).alias("n_symbols"),
        measures.duplicate_line_count(text).alias("n_dup_lines"),
        bind(doc_words, measures.repeated_word_count).alias("n_repeat_words"),
        when(length(text) >= rules.min_compared_characters, char_comparison).alias(
            "characters"
        ),
        when(n_words >= rules.min_compared_words, word_comparison).alias(
            "common_words"
        ),
    )
    # The generator stops predicate pushdown from duplicating the expensive metrics in a downstream filter.
    df = df.select("document", inline(array(metrics)))

    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_divergent = coalesce(
        col("characters.too_far") | col("common_words.too_far"), lit(False)
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~is_divergent,
        "character_distance": col("characters.distance"),
        "word_distance": col("common_words.distance"),
    }
    return df.withColumns(result_cols).drop("characters", "common_words")


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the square root of two histograms' Jensen-Shannon divergence in bits, or null if either is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalise_counts(counts),
        _normalise_counts(other_counts),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(F.abs(array_sum(terms, "double")))


def _compare_to_reference(
    histogram: Column, reference: Column, max_distance: float
) -> Column:
    """Return the ``distance`` from the reference and a ``too_far`` flag, adjusting the threshold for sample size."""

    def compare(counts: Column) -> Column:
        # Sampling noise alone gives n draws from k bins an expected divergence of (k - 1) / (8 n ln 2) bits.
        sampling_bias = try_divide(
            size(counts) - 1, 8 * math.log(2) * array_sum(counts)
        )
        threshold = sqrt(max_distance**2 + sampling_bias)
        return bind(
            jensen_shannon_distance(counts, reference),
            lambda distance: struct(
                distance.alias("distance"), (distance > threshold).alias("too_far")
            ),
        )

    return when(reference.isNotNull(), bind(histogram, compare))


def _normalise_counts(counts: Column) -> Column:
    total = array_sum(counts, "double")
    return bind(
        total,
        lambda bound_total: transform(
            counts, lambda count: try_divide(count, bound_total)
        ),
    )


def _pooled_histogram(profiles: DataFrame) -> Column:
    sums = profiles.agg(
        *(
            F.sum(col("usual_characters")[i])
            for i in range(measures.NUM_CHARACTER_CLASSES)
        )
    )
    totals = list(sums.first())
    return lit(None if None in totals else totals).cast("array<double>")
