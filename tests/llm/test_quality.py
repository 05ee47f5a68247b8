import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fitloom.frames import create_local_dataframe
from fitloom.llm.quality import (
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from fitloom.llm.text_measures import character_histogram, word_char_count
from tests.llm.corpora import (
    as_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)
from tests.support.compare import physical_plan

SCHEMA = "doc_id long, text string, lang string"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FUNCTION_WORDS = {"en": "the of and to in".split(), "de": "der die und zu das".split()}


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_typical_text(lang: str, seed: int, n_words: int = 100) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            f"{rng.choice(FUNCTION_WORDS[lang])} {word}"
            for word in make_random_text(seed, n_words // 2).split()
        )
        + "."
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, make_typical_text(lang, seed), lang)
        for lang in FUNCTION_WORDS
        for seed in range(40)
    ]
    rows += [(0, "x " * 50_000, "en"), (0, make_random_text(0, 20_000).upper(), "en")]
    return fit_language_profiles(
        documents(
            spark,
            [*rows, (1, "too few", "rare"), (2, None, "mute"), (3, "x", None)],
            SCHEMA,
        )
    )


def test_base_metrics_match_reference_implementation(spark, references):
    passage = make_random_text(7, 15)
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\nc a b\tc",
        "x\n\n\nx\n \n \nx \nx",
        "<#> a|b 5% R&D $*",
    ]
    texts += [
        f"{passage} {make_random_text(8, 30)} {passage}",
        f"{passage} {make_random_text(8, 29)} {passage}",
        make_random_text(9, 49),
        make_random_text(9, 50),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = (
        evaluate_quality(documents(spark, rows), references)
        .select("document.doc_id", *BASE_COLUMNS)
        .collect()
    )
    assert as_multiset(actual) == as_multiset(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in rows
    )


def test_rejects_texts_that_diverge_from_language_profile(spark, references):
    # Low-quality samples are synthesized by corrupting a typical text.
    text = make_typical_text("en", 99)
    cases = [
        (text, "en", True),
        (make_typical_text("de", 98, 50), "de", True),
        (text, None, True),
        (text, "rare", True),
        (text, "de", False),
        (make_random_text(1, 100), "en", False),
        (text.upper(), None, False),
        (re.sub(r"(\w{5,})", r"\1###$$", text), "en", False),
        (make_typical_text("en", 97, 20), "en", False),
    ]
    docs = documents(
        spark,
        [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)],
        SCHEMA,
    )
    evaluated_df = evaluate_quality(docs, references)
    actual = evaluated_df.orderBy("document.doc_id").collect()
    assert [row.kept for row in actual] == [
        expected_kept for *_, expected_kept in cases
    ]
    assert [row.word_distance is None for row in actual[:4]] == [
        False,
        False,
        True,
        True,
    ]
    assert (
        actual[-1].character_distance,
        actual[-1].word_distance,
        actual[-1].document.kept,
    ) == (None, None, "extra")
    assert not re.search("Python|Arrow", physical_plan(evaluated_df))


def test_only_base_rules_apply_when_profiles_are_fitted_on_empty_table(spark):
    empty_profiles = fit_language_profiles(documents(spark, []))
    assert evaluate_quality(documents(spark, []), empty_profiles).count() == 0
    assert (
        evaluate_quality(
            documents(spark, [(1, make_random_text(1, 60).upper())]), empty_profiles
        )
        .first()
        .kept
    )


def test_jensen_shannon_distance_and_character_histogram_match_known_values(spark):
    cases = [([1, 1], [5, 5]), ([3, 0], [0, 2]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    df = create_local_dataframe(spark, cases, "first array<int>, second array<int>")
    distances = [
        row[0]
        for row in df.select(
            jensen_shannon_distance(col("first"), col("second"))
        ).collect()
    ]
    assert distances == [0.0, 1.0, pytest.approx(0.311278**0.5), None]
    text = lit("Été 日本,\n42€!")
    assert df.select(character_histogram(text, word_char_count(text))).first()[0] == [
        4,
        2,
        1,
        2,
        2,
        1,
    ]
