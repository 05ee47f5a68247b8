"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_NAMES = (
    "doc document size words count node kept removed spans position epoch ticket tree ids start score "
    "n_words part hash _range"
).split()

# Fragments that trigger special tokenizer rules at their boundaries.
_FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\x01\x1c.,!'<7Σİ\u0301\U000323b0",
    "'s",
    "aa",
    "The",
    "\n\n",
]
_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, n_words: int, words_per_line: int = 10**9) -> str:
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def add_typos(text: str, seed: int, n_typos: int) -> str:
    """Return the text with a random letter appended to ``n_typos`` of its words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_typos):
        words[index] += rng.choice(string.ascii_lowercase)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, long and non-ASCII texts; null, extreme and duplicate IDs; and a duplicate row."""
    duplicate_text = make_random_text(901, 60, 20)
    return [
        (-(2**63), "short"),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "SHORT"),
        (
            9005,
            "Ärger ärger 日本語 😀 x y é \x00 \x01 it's <|endoftext|>\n\n<|endoftext|> 12½ "
            * 3,
        ),
        (9006, make_random_text(902, 30_000, 500)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, make_random_text(903, 70, 35)),
        (None, duplicate_text),
        (None, make_random_text(904, 55)),
        (None, None),
        (2**62, "a" * 700),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a 3-partition DataFrame with nulls for missing standard columns, plus extra columns with conflicting names."""
    docs = create_local_dataframe(spark, rows, schema).repartition(3)
    standard_cols = {"lang": "string", "source": "string", "n_chars": "long"}
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in standard_cols.items()
        if name not in docs.columns
    }
    return docs.withColumns(
        missing_cols | dict.fromkeys(CONFLICTING_NAMES, lit("extra"))
    )


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def as_multiset(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    components = []
    visited = set()
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for node in nodes:
        component, frontier = set(), {node} - visited
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - component
            )
        visited |= component
        components += [component] if component else []
    return components
