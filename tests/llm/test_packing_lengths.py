"""Sequence lengths chosen together, against the best packing of all."""

from __future__ import annotations

import random

from quotehouse.llm import packing


def cost(final):
    return sum(map(packing.sequence_cost, final))


def partitions(items):
    if not items:
        yield []
        return
    for rest in partitions(items[1:]):
        yield [[items[0]], *rest]
        for i in range(len(rest)):
            yield [*rest[:i], [items[0], *rest[i]], *rest[i + 1:]]


def test_equal_texts_share_the_length_that_suits_them():
    sequence, final = packing.pack([300] * 1000)
    assert cost(final) <= 355_000 and len(sequence) == 1000


def test_small_packings_are_close_to_the_best():
    r = random.Random(9)
    capacities, worse = (512, 1024, 2048), []
    for _ in range(150):
        lengths = [r.choice([r.randint(0, 400), r.randint(1, 2048)]) for _ in range(r.randint(1, 6))]
        sequence, final = packing.pack(lengths, capacities)
        held = [sum(n for n, s in zip(lengths, sequence) if s == k) for k in range(len(final))]
        assert all(n <= c and c in capacities for n, c in zip(held, final))
        best = min(cost(next(c for c in capacities if c >= sum(own)) for own in split)
                   for split in partitions(lengths) if max(map(sum, split)) <= 2048)
        worse.append(cost(final) / best)
    assert sum(worse) / len(worse) < 1.02 and max(worse) < 1.35
