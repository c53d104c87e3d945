"""Language identification by unigram models over pieces of a public vocabulary.

Each language has a probability for every piece. The probability of a word is the sum
over all ways to cut it into pieces, found by the forward algorithm; that of a text is
the product over its words. The piece probabilities are fitted by expectation
maximisation, which shares each training word among its segmentations.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.common import saved

#: About how many documents of each language the model learns from.
TRAINING_DOCS = 2_000
ROUNDS = 3
#: Share of each model that all bytes have alike, so no text is impossible in any language.
BYTE_SHARE = 0.001
#: Places after which the forward values are scaled up again. They fall by at most 1e-6 a byte,
#: so none is lost over the longest piece and these places.
SCALE_EVERY = 8
#: Words, and their bytes, that are scored at once.
BATCH_WORDS, BATCH_BYTES = 20_000, 1_000_000
#: Counts each language borrows from all languages together.
PRIOR = 2_000.0
#: Distinct words whose scores a task remembers.
KNOWN_WORDS = 300_000
UNKNOWN = "und"
_BASE = 0x100000001B3


class Pieces:
    """The vocabulary as sorted hashes of each length, and the forward algorithm over it.

    ``file`` lists base64 pieces with their ranks, one a line. Pieces that no lower-case word
    can hold are left out; all single bytes are pieces, so every word has a segmentation.
    """

    def __init__(self, file: str):
        with open(file, "rb") as lines:
            pieces = {base64.b64decode(line.split()[0]) for line in lines}
        pieces = {p for p in pieces if p == p.lower() and p.split() in ([p], [p[1:]])}
        pieces |= {bytes([b]) for b in range(256)}
        longest = max(map(len, pieces))
        self.keys = [np.sort(np.array([self.key(p) for p in pieces if len(p) == n], dtype=np.uint64))
                     for n in range(1, longest + 1)]
        self.first = np.cumsum([0, *map(len, self.keys)])
        self.powers = [np.uint64(pow(_BASE, k, 2 ** 64)) for k in range(longest)]

    def __len__(self) -> int:
        return int(self.first[-1])

    @staticmethod
    def key(piece: bytes) -> int:
        value = 0
        for b in piece:
            value = (value * _BASE + b + 1) % 2 ** 64
        return value

    def lattice(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, list]]:
        """For each place in the words: how many words reach it, and the pieces that end there.

        ``words`` has a column of bytes for each word, longest word first. A piece is a
        start, the words that have it there, and its number in each of them.
        """
        places = len(words)
        value = np.zeros(words.shape, np.uint64)
        ending = [[] for _ in range(places + 1)]
        for size, keys in enumerate(self.keys[:places], 1):
            value[size - 1:] += (words[:places - size + 1] + np.uint64(1)) * self.powers[size - 1]
            if not len(keys):
                continue
            at = np.minimum(np.searchsorted(keys, value[size - 1:]), len(keys) - 1)
            starts, rows = np.nonzero(keys[at] == value[size - 1:])
            whole = starts + size <= lengths[rows]  # not in the filling after a shorter word
            starts, rows = starts[whole], rows[whole]
            pieces = at[starts, rows] + self.first[size - 1]
            edges = np.flatnonzero(np.diff(starts, prepend=-1, append=-1))
            for low, high in zip(edges, edges[1:]):
                ending[starts[low] + size].append((int(starts[low]), rows[low:high], pieces[low:high]))
        active = np.searchsorted(-lengths, -np.arange(places + 1), side="right")
        yield from ((end, int(active[end]), ending[end]) for end in range(1, places + 1))

    def log_probability(self, words: list[bytes], chances: np.ndarray) -> np.ndarray:
        """For each word a row with its log probability under each column of ``chances``."""
        out = np.zeros((len(words), chances.shape[1]))
        for own, matrix, lengths in longest_first(words):
            forward = np.zeros((len(matrix) + 1, len(own), chances.shape[1]))
            forward[0], logs = 1, np.zeros((len(own), chances.shape[1]))
            for end, active, found in self.lattice(matrix, lengths):
                for start, rows, pieces in found:
                    forward[end, rows] += forward[start, rows] * chances[pieces]
                if end % SCALE_EVERY == 0:
                    recent = forward[max(0, end - len(self.keys)):end + 1, :active]
                    scale = recent.max(axis=0)
                    recent /= scale
                    logs[:active] += np.log(scale)
                done = np.flatnonzero(lengths[:active] == end)
                out[own[done]] = np.log(forward[end, done]) + logs[done]
        return out

    def expected(self, words: list[bytes], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Expected number of times each piece is used, by one model, over ``counts`` of words."""
        total = np.zeros(len(self))
        for own, matrix, lengths in longest_first(words):
            places, every = len(matrix), np.arange(len(own))
            # Each value is to be multiplied by e to the power of its log.
            forward, forward_log, backward, backward_log = np.zeros((4, places + 1, len(own)))
            forward[0] = backward[lengths, every] = 1

            def rescale(values, logs, new, other_end):
                low, high = sorted((new, other_end))
                recent, now = values[low:high + 1], logs[new].copy()
                scale = recent.max(axis=0)
                scale[scale == 0] = 1
                recent /= scale
                logs[low:high + 1] = now + np.log(scale)

            edges = []
            for end, _, found in self.lattice(matrix, lengths):
                forward_log[end] = forward_log[end - 1]
                for start, rows, pieces in found:
                    forward[end, rows] += forward[start, rows] * chances[pieces]
                    edges.append((start, end, rows, pieces))
                if end % SCALE_EVERY == 0:
                    rescale(forward, forward_log, end, max(0, end - len(self.keys)))
            # All edges that start at a place come before those that end there.
            edges.sort(key=lambda e: -e[0])
            at = places
            for start, end, rows, pieces in edges:
                while at > start:
                    if at % SCALE_EVERY == 0:
                        rescale(backward, backward_log, at, min(places, at + len(self.keys)))
                    at -= 1
                    backward_log[at] = backward_log[at + 1]
                backward[start, rows] += backward[end, rows] * chances[pieces]
            whole = np.log(forward[lengths, every]) + forward_log[lengths, every]
            for start, end, rows, pieces in edges:
                logs = forward_log[start, rows] + backward_log[end, rows] - whole[rows]
                share = forward[start, rows] * chances[pieces] * backward[end, rows] * np.exp(logs)
                total += np.bincount(pieces, share * counts[own[rows]], len(total))
        return total


def longest_first(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of words of similar, falling length: which words, their bytes (a column each), lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-lengths, kind="stable")
    k = 0
    while k < len(order):
        longest = int(lengths[order[k]])
        similar = int((lengths >= longest * 0.75).sum())
        own = order[k:min(similar, k + max(1, min(BATCH_WORDS, BATCH_BYTES // longest)))]
        flat = np.frombuffer(b"".join([words[i].ljust(longest, b"\0") for i in own]), np.uint8)
        yield own, np.ascontiguousarray(flat.reshape(-1, longest).T).astype(np.uint64), lengths[own]
        k += len(own)


def text_words(text: str) -> list[bytes]:
    """Lower-case words, each with a space before it as the vocabulary has them."""
    return text.lower().encode("utf-8", "replace").split()


class LanguageModel:
    """Fitted piece probabilities: a row for each piece, a column for each language."""

    def __init__(self, file: str, languages: list[str], chances: np.ndarray):
        self.file, self.languages, self.chances = file, languages, chances

    def predict(self) -> object:
        """A function of a text column: the language and its posterior probability."""
        file, languages, chances = self.file, self.languages, self.chances

        @F.pandas_udf("lang_pred string, score double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces, known, scores = Pieces(file), {}, np.zeros((0, len(languages)))
            for texts in batches:
                found = []
                for k in range(0, len(texts), 500):
                    some = [t if t and any(map(str.isalpha, t)) else None for t in texts.iloc[k:k + 500]]
                    words = [text_words(t) if t else [] for t in some]
                    new = list(set().union(*words).difference(known))
                    if len(known) + len(new) > KNOWN_WORDS and known:
                        known, scores = {}, scores[:0]
                        new = list(set().union(*words))
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    scores = np.vstack([scores, pieces.log_probability([b" " + w for w in new], chances)])
                    for text, own in zip(some, words):
                        if text is None or not languages:
                            found.append((UNKNOWN, 0.0))
                            continue
                        at = np.fromiter(map(known.__getitem__, own), np.int64, len(own))
                        total = scores[at].sum(axis=0)
                        best = int(total.argmax())
                        found.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
                yield pd.DataFrame(found, columns=["lang_pred", "score"])

        return predict


def fit_languages(docs: DataFrame, vocabulary: str, sample: int = TRAINING_DOCS) -> LanguageModel:
    """Fit a model for every non-NULL lang of ``docs`` (doc_id, text, lang).

    A hash of the doc_id picks about ``sample`` documents of each language.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    pieces = len(Pieces(vocabulary))
    chances = np.full((pieces, len(languages)), 1 / pieces)
    if not languages:
        return LanguageModel(vocabulary, [], chances)
    shares = spark.createDataFrame([(s, i, sample / sizes[s]) for i, s in enumerate(languages)],
                                   "lang string, column int, share double")
    chosen = (docs.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("share") * 1_000_003))
    words = saved(chosen.select("column", F.explode(F.array_remove(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), ""))
                                .alias("word")).groupBy("column", "word").count())
    for _ in range(ROUNDS):
        def share(batches: Iterator[pd.DataFrame], chances=chances) -> Iterator[pd.DataFrame]:
            model, total = Pieces(vocabulary), np.zeros_like(chances)
            for batch in batches:
                for column, own in batch.groupby("column"):
                    total[:, column] += model.expected([b" " + w.encode("utf-8", "replace") for w in own["word"]],
                                                       own["count"].to_numpy(float), chances[:, column])
            piece, column = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "column": column, "n": total[piece, column]})

        counts = (words.mapInPandas(share, "piece int, column int, n double")
                  .groupBy("piece", "column").agg(F.sum("n").alias("n")).toPandas())
        total = np.zeros_like(chances)
        total[counts["piece"], counts["column"]] = counts["n"]
        common = (total.sum(axis=1, keepdims=True) + 0.01) / (total.sum() + 0.01 * pieces)
        chances = (1 - BYTE_SHARE) * (total + PRIOR * common) / (total.sum(axis=0) + PRIOR)
        chances[:256] += BYTE_SHARE / 256
    return LanguageModel(vocabulary, languages, chances)


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """One in ``parts`` documents, by the crc32 of the id as text. A NULL id is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == 0


def identify_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Learn from the documents not held out, and predict the language of all.

    ``docs`` has doc_id, text and lang. Returns doc_id, held_out, lang_pred and score.
    A text that is NULL or has no letter is ``und`` with score 0, as is every text when
    there is nothing to learn from. Repeated rows are predicted each; an empty table
    gives no rows.
    """
    docs = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    predict = fit_languages(docs.where("NOT held_out"), vocabulary).predict()
    return docs.select("doc_id", "held_out", predict("text").alias("p")).select("doc_id", "held_out", "p.*")
