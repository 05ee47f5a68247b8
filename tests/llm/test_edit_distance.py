import numpy as np
import pytest

from fitloom.llm import edit_distance
from fitloom.llm.edit_distance import levenshtein, similar_pairs
from tests.llm.corpora import make_random_text, add_typos
from tests.llm.test_line_dedup import reference_edit_distance


def test_long_near_duplicates_use_only_narrowest_band(monkeypatch):
    band_widths, original = [], edit_distance._within
    monkeypatch.setattr(
        edit_distance,
        "_within",
        lambda *args: band_widths.append(args[2]) or original(*args),
    )
    # Synthetic typo variants of one long line.
    line = make_random_text(1, 200)
    assert similar_pairs(
        [line] * 100, [add_typos(line, seed, 20) for seed in range(100)], 80
    ).all()
    assert band_widths == [1]


@pytest.mark.parametrize("alphabet", [2, 30, 900])
@pytest.mark.parametrize("length", [60, 319, 320, 639, 1000])
def test_similar_pairs_is_exact_at_band_boundary(alphabet, length):
    # Synthetic strings, each paired with a copy shifted and truncated by roughly the maximum edit distance.
    rng = np.random.default_rng(length)
    pairs = []
    max_distance = length // 5
    for i in range(300):
        text = "".join(map(chr, 0x4E00 + rng.integers(alphabet, size=2 * length)))
        n_edits = (
            max_distance + i % 3 - 1 if alphabet > 2 else rng.integers(2 * max_distance)
        )
        n_insertions = rng.integers(n_edits // 2 + 1)
        step = 1 if i % 2 else -1
        pairs.append(
            (
                text[:length][::step],
                text[n_edits - n_insertions : length + n_insertions][::step],
            )
        )
    expected = [levenshtein(*pair) <= max_distance for pair in pairs]
    assert similar_pairs(*zip(*pairs), 80).tolist() == expected
    assert 0 < sum(expected) < len(pairs)


def test_levenshtein_is_exact_within_limit_and_exits_early_above_it():
    assert levenshtein("a" * 500, "b" * 500, 500) == 500
    assert 100 < levenshtein("a" * 500, "b" * 500, 100) < 150


@pytest.mark.parametrize(
    ("cut", "added"), [(0, 0), (40, 40), (90, 0), (5, 70), (300, 20)]
)
def test_single_pair_band_covers_all_alignments_within_limit(cut, added):
    # A synthetic line and a shifted copy with typos.
    text = make_random_text(cut, 300)
    left = text[:700]
    right = add_typos(text[cut : 700 + added], cut, 3)
    distance = reference_edit_distance(left, right)
    for pair in (left, right), (right, left), (left[::-1], right[::-1]):
        assert levenshtein(*pair) == levenshtein(*pair, distance) == distance
        assert levenshtein(*pair, distance - 1) >= distance


def test_similar_pairs_is_exact_for_large_alphabet():
    # Synthetic strings, each paired with a shifted copy at up to twice the maximum edit distance.
    rng = np.random.default_rng(0)
    texts = [
        "".join(map(chr, 0x4E00 + rng.integers(9000, size=500))) for _ in range(160)
    ]
    shifted = [text[i % 80 : 400 + i % 80] for i, text in enumerate(texts)]
    is_similar = similar_pairs([text[:400] for text in texts], shifted, 80)
    assert is_similar.tolist() == [i % 80 <= 40 for i in range(160)]


def test_only_oversized_pair_falls_back_to_unbatched_comparison(monkeypatch):
    unbatched_pairs = []
    original = edit_distance.are_similar
    monkeypatch.setattr(
        edit_distance,
        "are_similar",
        lambda *args: unbatched_pairs.append(args[:2]) or original(*args),
    )
    # Synthetic typo variants of lines of varying length.
    lines = [make_random_text(seed, 100 + 2 * seed) for seed in range(100)] + [
        make_random_text(0, 5000)
    ]
    assert similar_pairs(lines, [add_typos(line, 0, 2) for line in lines], 80).all()
    assert len(unbatched_pairs) == 1 and lines[-1] in unbatched_pairs[0]
