import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import line_crowds
from fitloom.llm.line_traits import LineDedupSettings, extract_line_features
from tests.llm.corpora import make_random_text, add_typos


@pytest.mark.parametrize("tile_count", [1, 2])
def test_find_tile_edges_connects_near_duplicates_with_few_comparisons_per_line(
    monkeypatch, tile_count
):
    pair_counts = []
    original = line_crowds.similar_pairs
    monkeypatch.setattr(
        line_crowds,
        "similar_pairs",
        lambda *args: pair_counts.append(len(args[0])) or original(*args),
    )
    # Synthetic typo variants of two lines.
    lines = [
        add_typos(make_random_text(seed // 400, 40), seed, 1) for seed in range(600)
    ]
    settings = LineDedupSettings()
    nodes = np.arange(len(lines))
    tile_data = {
        "group": nodes,
        "slots": [b""] * len(lines),
        "traits": [
            record.tobytes()
            for record in extract_line_features(pa.array(lines), settings)
        ],
        "line": lines,
        "tile": nodes % tile_count,
        "met": (nodes + 1) % tile_count,
    }
    edges = line_crowds.find_tile_edges(
        pa.table(tile_data), settings, once=False
    ).to_pylist()
    assert edges == [
        {"a": node, "b": node // 400 * 400} for node in range(600) if node % 400
    ]
    assert sum(pair_counts) < 2 * len(lines)
