import random

import numpy as np
import pytest

from fitloom.llm.gru import PADDING_ID, ByteGru
from fitloom.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
    predict_byte_languages,
)
from tests.llm.corpora import documents, make_edge_case_rows

SCHEMA = "doc_id long, text string, lang string"

# Two of the synthetic languages use the same letters in a different order, so only a sequence model can distinguish them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "greek": ["λο", "γα", "μη"],
}


def make_sentence(lang: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_sentence(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    invalid_rows = [
        (1, make_sentence("up", 0), None),
        (2, None, "none"),
        (3, "12 34", "digits"),
    ]
    return fit_language_model(
        documents(spark, rows + invalid_rows, SCHEMA), LanguageSettings(steps=120)
    )


def test_prediction_uses_full_text(spark, model):
    rows = [
        (seed, make_sentence(lang, seed, 5), lang)
        for seed, lang in enumerate([*SYLLABLES] * 5, 100)
    ]
    rows.append(
        (
            0,
            f"{make_sentence('up', 1, 3000)} {make_sentence('down', 2, 30_000)}",
            "down",
        )
    )
    predictions = identify_languages(
        documents(spark, rows, SCHEMA).drop("lang"), model
    ).collect()
    assert model.languages == ("down", "greek", "up")
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        doc_id: lang for doc_id, _, lang in rows
    }


def test_labels_each_byte_of_mixed_language_text(spark, model):
    segments = {"up": make_sentence("up", 1), "greek": make_sentence("greek", 2)}
    labels = dict(
        predict_byte_languages(
            documents(spark, [(1, "".join(segments.values())), (2, None)]), model
        ).collect()
    )
    expected = [
        model.languages.index(lang)
        for lang, text in segments.items()
        for _ in text.encode()
    ]
    assert np.mean(np.array(labels[1]) == expected) > 0.85
    assert labels[2] == []


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*make_edge_case_rows(), (5, "12 + 34 = 46")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        5,
        9001,
        9002,
        9003,
        None,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    assert identify_languages(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "abc", "only")], ("only", 1.0))]
)
def test_model_handles_zero_or_one_language(spark, rows, expected):
    trivial_model = fit_language_model(documents(spark, rows, SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "some text")]), trivial_model).first()[
            1:
        ]
        == expected
    )


def make_float64_network() -> ByteGru:
    parameters = ByteGru.untrained(3, 4, np.random.default_rng(0)).parameters
    return ByteGru(
        {name: values.astype(np.float64) for name, values in parameters.items()}
    )


def test_backpropagation_matches_finite_differences():
    network = make_float64_network()
    classes = np.array([2, 0])
    input_ids = np.array([[1, 2, 0, 2, 3], [3, 1, 0, PADDING_ID, PADDING_ID]]).T

    def compute_loss() -> float:
        return -np.log(
            network.label(input_ids)[:, classes, [0, 1]][input_ids != PADDING_ID]
        ).mean()

    for name, gradient in network.gradients(input_ids, classes).items():
        values = network.parameters[name].reshape(-1)
        for i in range(min(len(values), 100)):
            base_loss = compute_loss()
            values[i] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.ravel()[i], abs=1e-5
            ), name
            values[i] -= 1e-7


def test_padding_does_not_affect_predictions():
    network = make_float64_network()
    input_ids = np.array([[7, 8, 9, PADDING_ID, PADDING_ID]]).T
    assert network.label(input_ids)[:3] == pytest.approx(network.label(input_ids[:3]))
