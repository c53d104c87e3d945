"""Packing token examples into sequences under several limits at once.

Vector bin packing: a sequence has room for so many tokens, segments and loss-bearing tokens.
Of the examples that fit whole, the one whose needs best match the room that is left (the
greatest dot product of the two) goes in next. When none fits whole, one is cut to fill the
sequence, and the rest of it waits for a later one.

Every task packs the rows that it reads, so nothing is shuffled and no group of rows can grow
too large for its task; only the last sequence of a task is not full.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.token_files import KNOWN_WORDS, slices

#: Examples that a task chooses from.
POOL = 1024
#: Tokens in one batch of results.
BATCH_TOKENS = 500_000
#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: A space before white space or the end: here the split of a text depends on what follows.
_UNEVEN = r" ([\s\pZ\x0B\x1C-\x1F\x{85}]|$)"


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def pack(examples: Iterable[tuple[Any, int, int]], limits: Limits,
         pool: int = POOL) -> Iterator[tuple[Any, int, int, int, int]]:
    """Pieces of ``examples`` as (example, start, length, sequence, offset).

    An example is (anything, tokens, tokens before the first one that bears loss).
    """
    source = iter(examples)
    full = np.array(limits, dtype=float)
    names: list[Any] = [None] * pool
    start, prompt, needs = np.zeros(pool, np.int64), np.zeros(pool, np.int64), np.zeros((pool, 3))
    count = sequence = 0
    while True:
        while count < pool and (example := next(source, None)) is not None:
            names[count], tokens, prompt[count] = example
            start[count], needs[count] = 0, (tokens, 1, tokens - prompt[count])
            count += 1
        if not count:
            return
        room, offset = full.copy(), 0
        while count and room[0] and room[1]:
            need = needs[:count]
            match = np.where((need <= room).all(axis=1), need @ (room / full**2), -1)
            i = int(match.argmax())
            length = int(need[i, 0])
            if match[i] < 0:  # nothing fits whole: cut the longest of those that give most
                free = np.maximum(prompt[:count] - start[:count], 0) + room[2]
                gives = np.minimum(np.minimum(free, room[0]), need[:, 0])
                i = int(np.where(gives == gives.max(), need[:, 0], -1).argmax())
                length = int(gives[i])
                if not length:
                    break
            yield names[i], int(start[i]), length, sequence, offset
            start[i] += length
            left = need[i, 0] - length
            loss = min(left, need[i, 2])
            room -= (length, 1, need[i, 2] - loss)
            offset += length
            needs[i] = left, 1, loss
            if not left:
                count -= 1
                names[i], start[i], prompt[i], needs[i] = names[count], start[count], prompt[count], needs[count]
                names[count] = None
        sequence += 1


class SpacedWordEncoder:
    """Encodes texts word by word and remembers the ids of words already seen.

    The split before merging always parts a text before a space that a visible character
    follows, so ids are those of the words in turn, each with the space before it. Texts with
    other spaces are encoded whole.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.spaced = np.zeros(len(ranks) + 1, dtype=bool)
        self.spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype=np.uint32)

    def learn(self, words: list[str]) -> None:
        """Remember words; the first of a text is marked by a tab and has no space."""
        firsts = [w for w in words if w[:1] == "\t"]
        others = [w for w in words if w[:1] != "\t"]
        ids = self.whole("".join([f" {w}" for w in others]))
        starts = np.flatnonzero(self.spaced[ids])
        assert len(starts) == len(others)
        single = [self.whole(w[1:]) for w in firsts]
        ends = np.concatenate([np.append(starts[1:], len(ids))[:len(others)],
                               len(ids) + np.cumsum([len(x) for x in single], dtype=np.int64)])
        self.known.update(zip(others + firsts, range(len(self.known), len(self.known) + len(words))))
        self.ends = np.concatenate([self.ends, ends.astype(np.int64) + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids, *single])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a NULL has none."""
        texts = pc.fill_null(texts, "")
        apart = pc.or_(pc.match_substring_regex(texts, _UNEVEN), pc.match_substring(texts, END_OF_TEXT))
        even = pc.binary_join_element_wise("\t", pc.if_else(apart, "", texts), "")
        words = pc.split_pattern(even, pattern=" ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS and self.known:
            self.forget()
            new = distinct
        if new:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        place = place[coded.indices.to_numpy()]
        first, many = self.ends[place], self.ends[place + 1] - self.ends[place]
        before = np.concatenate([[0], np.cumsum(many)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(first - before[:-1], many)]
        found = np.split(ids, before[np.cumsum(pc.list_value_length(words).to_numpy())][:-1])
        for i in np.flatnonzero(apart.to_numpy(zero_copy_only=False)):
            found[i] = self.whole(texts[int(i)].as_py())
        return found


def pack_examples(docs: DataFrame, folder: str, end_id: int, limits: Limits = Limits(),
                  prompt: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences within ``limits``.

    ``folder`` holds the vocabulary ``byte_bpe_50k.tiktoken``. An example is the ids of its
    text and ``end_id``; with a ``prompt`` column, that text's ids come first and bear no loss.

    Returns a row for each piece: doc_id, start (ids of its row before it), length, ids
    (little-endian 32-bit integers), doc_tokens, sequence_id and offset in the sequence. Each
    id lies in one piece. A NULL or empty text is one end id; repeated rows are packed each; a
    NULL doc_id stays NULL; an empty table gives no rows.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedWordEncoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))

        def examples():
            for batch in batches:
                for some in slices(batch):
                    texts = encoder.encode(some["text"])
                    asked = encoder.encode(some["prompt"]) if prompt else [texts[0][:0]] * len(texts)
                    for doc_id, question, ids in zip(some["doc_id"].to_pylist(), asked, texts):
                        ids = np.concatenate([question, ids, [end_id]]).astype("<u4")
                        yield (doc_id, ids), len(ids), len(question)

        base, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for (doc_id, ids), start, length, sequence, offset in pack(examples(), limits):
            rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                         base + sequence, offset))
            held += length
            if held >= BATCH_TOKENS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    long = pa.int64()
    schema = pa.schema([("doc_id", long), ("start", long), ("length", long), ("ids", pa.binary()),
                        ("doc_tokens", long), ("sequence_id", long), ("offset", long)])
    return docs.select("doc_id", "text", *([F.col(prompt).alias("prompt")] if prompt else [])).mapInArrow(
        work, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
