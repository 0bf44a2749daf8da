"""Memory that word statistics of a large batch take."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from ladle.llm import quality, similar
from ladle.llm.words import find_words, slices

from .conftest import prose


def test_a_large_batch_takes_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array([prose(i, 400) for i in range(50)] * 40)], ["text"])
    assert batch.nbytes > 4 << 20
    tracemalloc.start()
    for part in slices(batch, "text"):
        quality._repeated_words(find_words(part.column("text")))
        similar.shingle_sets(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
