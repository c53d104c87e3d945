"""Token files with random access: directly addressable codes.

An id is split into chunks of eight bits, one level each. A level holds the low
chunks of its ids, a bitmap telling which ids go on in the next level, and a rank
directory (ones before each 512 bits) that finds an id's place there. Any token is
read with a few bytes from each level; nothing has to be decoded in blocks.

A file is the 8-byte magic, the header's length (4 bytes), a JSON header naming the
sections with their types and lengths, and the sections. Files go to the shared
folder of the session; a table of them (:func:`write_tokens`) lists those that count.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.llm.common import saved
from quotehouse.session import work_dir

MAGIC = b"DACTOK01"
#: A file is closed once it has this many tokens, at the end of a document.
FILE_TOKENS = 4_000_000
#: Text bytes encoded by one task, and the distinct words whose ids it remembers. The more
#: text a task has, the fewer of its words are new.
TASK_BYTES, KNOWN_WORDS = 64_000_000, 400_000
RANK_BITS = 512
#: Text bytes encoded at once.
SLICE_BYTES = 1_000_000
#: Punctuation after a letter is set apart, which makes fewer different words; not | and >,
#: which stand in the tokenizer's special tokens.
_STOPS = r"([a-zß-öø-ÿ])([!-&(-/:-=?@\[-`{}~])", r"\1 \2"


def levels(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, continuation bitmap and rank directory of each level of ``ids``."""
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, dtype=bool)
        bits[:len(rest)] = more
        ones = bits.reshape(-1, RANK_BITS).sum(axis=1, dtype=np.uint32)
        yield ((rest & 255).astype(np.uint8), np.packbits(bits, bitorder="little"),
               (np.cumsum(ones) - ones).astype(np.uint32))
        if not more.any():
            return
        rest = rest[more] >> 8


def write_file(folder: str, doc_ids: list, starts: np.ndarray, ids: np.ndarray) -> str:
    """Write one file and return its path. A retried task writes another name."""
    sections = [("docs", np.array([d or 0 for d in doc_ids], dtype=np.int64)),
                ("null_docs", np.array([d is None for d in doc_ids], dtype=np.uint8)),
                ("starts", np.append(starts, len(ids)).astype(np.int64))]
    for k, (chunks, bitmap, ranks) in enumerate(levels(ids)):
        sections += [(f"chunks{k}", chunks), (f"bitmap{k}", bitmap), (f"ranks{k}", ranks)]
    header = json.dumps([[n, a.dtype.str, len(a)] for n, a in sections]).encode()
    store, path = located(f"{folder}/{uuid.uuid4().hex}.dac")
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as out:
        out.write(MAGIC + len(header).to_bytes(4, "little") + header)
        for _, array in sections:
            out.write(array.tobytes())
    return path.rpartition("/")[2]


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a Hadoop-style path (``file:/a``, ``hdfs://...``)."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class TokenFile:
    """Reads documents or single tokens of a file, by byte ranges."""

    def __init__(self, path: str):
        store, inner = located(path)
        self.file = store.open_input_file(inner)
        start = self.file.read_at(12, 0)
        if start[:8] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        size = int.from_bytes(start[8:], "little")
        self.sections, at = {}, 12 + size
        for name, kind, count in json.loads(self.file.read_at(size, 12)):
            self.sections[name] = at, np.dtype(kind), count
            at += np.dtype(kind).itemsize * count

    def part(self, name: str, first: int = 0, last: int | None = None) -> np.ndarray:
        """Elements first..last-1 of a section."""
        at, kind, count = self.sections[name]
        last = count if last is None else min(last, count)
        return np.frombuffer(self.file.read_at((last - first) * kind.itemsize,
                                               at + first * kind.itemsize), kind)

    def tokens(self, first: int, last: int, level: int = 0) -> np.ndarray:
        """Ids first..last-1, reading only their own chunks."""
        if first >= last:
            return np.zeros(0, dtype=np.uint32)
        ids = self.part(f"chunks{level}", first, last).astype(np.uint32)
        block = first // RANK_BITS
        bits = np.unpackbits(self.part(f"bitmap{level}", block * RANK_BITS // 8, -(-last // 8)),
                             bitorder="little").astype(bool)
        skip = first - block * RANK_BITS
        more = bits[skip:skip + last - first]
        if more.any():
            rank = int(self.part(f"ranks{level}", block, block + 1)[0]) + int(bits[:skip].sum())
            ids[more] |= self.tokens(rank, rank + int(more.sum()), level + 1) << 8
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words already seen.

    The tokenizer lower-cases, drops white space and never joins characters across it or
    letters with punctuation, so the ids of a text are those of its words in turn.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.word_end[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        # The tokenizer's own results take far more memory than the ids: few texts at a time.
        return [np.array(x.ids, dtype=np.uint32) for k in range(0, len(texts), 16)
                for x in self.tokenizer.encode_batch_fast(texts[k:k + 16], add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        letters = [w for w in words if w.isalpha()]
        # Words of letters only are encoded many at a time; the last piece of each is marked.
        lines = [" ".join(letters[k:k + 500]) for k in range(0, len(letters), 500)]
        ids = np.concatenate([self.ids[:0], *self.encoded(lines)])
        ends = np.flatnonzero(self.word_end[ids]) + 1
        if len(ends) != len(letters):  # a letter that lower-cases to more than letters
            letters, ids, ends = [], ids[:0], ends[:0]
        others = list(set(words).difference(letters))
        single = self.encoded(others)
        ends = np.concatenate([ends, len(ids) + np.cumsum([len(x) for x in single], dtype=np.int64)])
        self.known.update(zip(letters + others, range(len(self.known), len(self.known) + len(words))))
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids, *single])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; a NULL has none."""
        apart = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), *_STOPS)
        words = pc.ascii_split_whitespace(apart)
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
        first, count = self.ends[place], self.ends[place + 1] - self.ends[place]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(first - before[:-1], count)]
        last = np.cumsum(pc.list_value_length(words).to_numpy())
        return ids, np.diff(before[last], prepend=0)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows with about SLICE_BYTES of text; a longer text is one run."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    edges = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
    for a, b in zip([0, *edges], [*edges, len(sizes)]):
        yield batch.slice(a, b - a)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all of ``docs`` (doc_id, text) into token files, in ascending doc_id order.

    ``end_id`` ends each document. A NULL text is an empty one, a NULL doc_id comes
    first, rows with the same doc_id follow each other by text, and an empty table gives
    no files. Returns a row for each file: path, n_tokens, and start, the tokens in all
    files before it.
    """
    folder = folder or work_dir(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder, part = WordEncoder(tokenizer_file), TaskContext.get().partitionId()
        docs_in, counts, parts, size, files = [], [], [], 0, 0

        def close():
            many = np.concatenate(counts)
            name = write_file(folder, docs_in, np.cumsum(many) - many, np.concatenate(parts))
            return pa.RecordBatch.from_pylist([{"part": part, "number": files, "path": f"{folder}/{name}",
                                                "n_tokens": size}], schema=listed)

        for batch in batches:
            for some in slices(batch):
                ids, many = encoder.encode(some["text"])
                docs_in += some["doc_id"].to_pylist()
                counts.append(many + 1)
                parts.append(np.insert(ids, np.cumsum(many), end_id))
                size += len(parts[-1])
                if size >= FILE_TOKENS:
                    yield close()
                    docs_in, counts, parts, size, files = [], [], [], 0, files + 1
        if docs_in:
            yield close()

    listed = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())])
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (docs.select("doc_id", "text").repartitionByRange(1 + size // TASK_BYTES, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    files = saved(ordered.mapInArrow(write, "part int, number int, path string, n_tokens long"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """The documents of token files, read back: doc_id, start (tokens before it in all
    files), n_tokens and ids_crc32 (crc32 of the ids as little-endian 32-bit integers)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["start"]):
                file = TokenFile(path)
                starts, null = file.part("starts"), file.part("null_docs").astype(bool)
                ids = file.tokens(0, int(starts[-1])).astype("<u4")
                yield pd.DataFrame({
                    "doc_id": pd.Series(file.part("docs"), dtype="Int64").mask(null),
                    "start": starts[:-1] + base, "n_tokens": np.diff(starts),
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]})

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
