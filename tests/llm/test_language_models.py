"""Piece probabilities against sums over all segmentations, and texts in scripts never learnt."""

from __future__ import annotations

import os
import random
from math import exp, isclose, log

import numpy as np
import pytest

from quotehouse.llm import language_id


@pytest.fixture(scope="module")
def pieces():
    return language_id.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def number(pieces, piece):
    keys = pieces.keys[len(piece) - 1] if len(piece) <= len(pieces.keys) else []
    found = np.flatnonzero(np.asarray(keys, np.uint64) == np.uint64(pieces.key(piece)))
    return int(found[0] + pieces.first[len(piece) - 1]) if len(found) else None


def segmentations(pieces, word):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if (own := number(pieces, word[:n])) is not None:
            yield from ([own, *rest] for rest in segmentations(pieces, word[n:]))


def test_probability_is_the_sum_over_all_segmentations(pieces):
    chances = np.random.default_rng(1).random((len(pieces), 2)) / len(pieces)
    words = [b" the", b" word", b"a", b" understood", " über".encode(), b" x-ray's"]
    logs = pieces.log_probability(words, chances)
    used = pieces.expected(words, np.arange(1.0, 7), chances[:, 0])
    wanted = np.zeros(len(pieces))
    for i, word in enumerate(words):
        cuts = list(segmentations(pieces, word))
        for k in range(2):
            assert isclose(logs[i, k], log(sum(np.prod(chances[cut, k]) for cut in cuts)), rel_tol=1e-9)
        for cut in cuts:
            np.add.at(wanted, cut, (i + 1) * np.prod(chances[cut, 0]) / exp(logs[i, 0]))
    assert np.allclose(used, wanted)


def test_long_words_keep_the_pieces_across_every_place(pieces):
    r = random.Random(2)
    long_piece = " действительно".encode()
    assert number(pieces, long_piece) is not None
    chances = np.full((len(pieces), 1), 1e-5)
    for word in (bytes(r.randrange(97, 100) for _ in range(3000)), ("ab" * 40).encode() + long_piece + b"c" * 90):
        logs = np.full(len(word) + 1, -np.inf)  # a plain forward algorithm over logarithms
        logs[0] = 0
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - len(pieces.keys)), end):
                if number(pieces, word[start:end]) is not None:
                    logs[end] = np.logaddexp(logs[end], logs[start] + log(1e-5))
        assert isclose(pieces.log_probability([word, b" a"], chances)[0, 0], logs[-1], rel_tol=1e-9)
        used = pieces.expected([word], np.ones(1), chances[:, 0])
        sizes = np.repeat(np.arange(len(pieces.keys)) + 1, [len(k) for k in pieces.keys])
        assert isclose((used * sizes).sum(), len(word), rel_tol=1e-9)


def test_texts_in_unknown_scripts_have_a_score(spark):
    # Made-up texts: two invented languages to learn, and scripts that neither uses.
    r = random.Random(3)
    rows = [(i, " ".join(r.choice("bdfg" if i % 2 else "klmn") + r.choice("aeiou") for _ in range(60)),
             "one" if i % 2 else "two") for i in range(400)]
    odd = ["မြန်မာဘာသာစကား" * 40, "ⵜⴰⵎⴰⵣⵉⵖⵜ " * 50, "𒀀𒁀𒂀" * 300, "word 𒀀𒁀𒂀𒀀𒁀𒂀𒀀𒁀𒂀𒀀𒁀𒂀", "漢" * 20_000]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(odd)],
                                 "doc_id long, text string, lang string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = {x.doc_id: x for x in language_id.identify_languages(docs, vocabulary).collect()}
    assert all(0 <= x.score <= 1 and x.lang_pred in ("one", "two") for x in found.values())
    assert all(found[i].lang_pred == lang for i, _, lang in rows if found[i].held_out)
