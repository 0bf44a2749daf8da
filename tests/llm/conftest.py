"""Small made-up documents that every text operator must cope with."""

from __future__ import annotations

import random

import pytest

WORDS = ["amber", "bolt", "cedar", "drift", "ember", "fjord", "grove", "haven", "inlet", "jetty",
         "knoll", "larch", "mesa", "north", "ochre", "pebble", "quartz", "ridge", "slate", "tarn"]


def prose(seed: int, n: int) -> str:
    """``n`` random words with some lines and full stops."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" "] * 12 + [". ", ".\n", ",  "]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\n", "one", "  two words\t", "a\x0bb\x0cc\rd", "é ß x 　 y", "end  \n\n next",
            prose(1, 3000), prose(2, 40), prose(2, 40), "A " * 30, "x" * 5000, "UPPER lower " + prose(3, 20)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Odd texts, a repeated row, null ids and extra columns that clash with result names."""
    rows = [(i, t, i, "s") for i, t in enumerate(odd_texts)] + [(4, "one", 4, "s"), (None, prose(4, 30), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long, spans string").repartition(3)
