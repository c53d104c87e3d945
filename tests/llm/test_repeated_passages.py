"""Repeated passages against a list of all stretches of fifty words."""

from __future__ import annotations

import random

from quotehouse.llm import suffix_dedup
from quotehouse.llm.suffix_dedup import PASSAGE


def _repeated_words(rows):
    """(doc_id, position) of the words in a stretch that a document before it holds too."""
    first, found = {}, set()
    for doc, text in sorted(rows):
        words = (text or "").split()
        for at in range(len(words) - PASSAGE + 1):
            if first.setdefault(tuple(words[at:at + PASSAGE]), doc) != doc:
                found |= {(doc, k) for k in range(at, at + PASSAGE)}
    return found


def test_passages_equal_all_repeats_of_fifty_words(spark):
    # Made-up words. Passages of 40 to 400 words are copied whole, some with a word changed,
    # left out or added, so that a copy of a copy agrees with either in different places.
    rng = random.Random(11)
    new = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows, texts = [], []
    for doc in range(120):
        words = new(rng.randrange(60))
        for _ in range(rng.randrange(4)):
            if texts:
                source = rng.choice(texts)
                at = rng.randrange(len(source) + 1)
                part = source[at:at + rng.choice([40, 47, 49, 50, 51, 60, 120, 400])]
                for _ in range(rng.randrange(3)):
                    k = rng.randrange(len(part) + 1)
                    part = part[:k] + new(rng.randrange(2)) + part[k + rng.randrange(2):]
                words += part
            words += new(rng.randrange(200))
        texts.append(words)
        rows.append((doc, " ".join(words)))
    found = suffix_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    reported = {(r.doc_id, k) for r in found for k in range(r.first_word, r.first_word + r.n_words)}
    assert reported == _repeated_words(rows) and reported
    assert all(r.n_words >= PASSAGE for r in found)
    for r in found:
        ours, theirs = (texts[d][at:at + PASSAGE] for d, at in [
            (r.doc_id, r.first_word), (r.from_doc_id, r.from_first_word)])
        assert ours == theirs and r.from_doc_id in r.from_doc_ids
