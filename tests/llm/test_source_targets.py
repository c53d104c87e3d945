"""Sources of any size meet their target weights."""

from __future__ import annotations

from collections import defaultdict

import pytest

from quotehouse.llm import mixing


@pytest.mark.parametrize("sizes", [(200, 200, 130), (40_000, 9_000, 150), (3_000, 5)])
def test_each_source_gives_about_its_target(spark, sizes):
    # Made-up texts of a few words each.
    rows = [(1000 * i + k, "word " * min(20, size - 20 * k), f"s{i}")
            for i, size in enumerate(sizes) for k in range(-(-size // 20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, wanted = defaultdict(int), {}
    for r in mixing.words_taken(mixing.mix_sources(docs)).collect():
        assert 0 <= r.taken <= mixing.MAX_REPEATS * r.size
        taken[r.source_size, r.target] += r.taken
        wanted[r.source_size, r.target] = r.target
    targets = mixing.target_sizes(list(sizes), list(mixing.WEIGHTS[:len(sizes)]))
    assert sorted(set(wanted.values())) == sorted(set(targets))
    assert all(abs(taken[k] - wanted[k]) <= max(2, 0.03 * wanted[k]) for k in wanted)
