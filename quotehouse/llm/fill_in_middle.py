"""Fill-in-the-middle: move the middle of a text behind its end, and back.

A text is cut into prefix, middle and suffix between two of its lines. The transformed text
names the three parts by markers and puts the middle last, so a model that reads left to right
learns to fill gaps.

All texts of a batch are moved at once. The parts shift their bytes by different distances:
differences between neighbouring parts are noted where each part starts, their running sum is the
shift of every byte, and one scatter writes all bytes to their places. The way back reads the
parts off the markers and gathers the bytes from the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.token_files import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a marker
FORMS = np.array(["plain", "psm", "spm"], dtype=object)
_TEXTS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                    ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in a row, and where each text starts (and the last one ends)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def _strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32).tobytes()),
                                       pa.py_buffer(data.tobytes()))


def _marks(data: np.ndarray) -> np.ndarray:
    """Where a marker starts."""
    if len(data) < MARK:
        return np.zeros(0, np.int64)
    letters = np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8))
    return np.flatnonzero((data[:-2] == ord("<")) & letters & (data[2:] == ord(">")))


def _layout(starts: np.ndarray, parts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the bytes of the original texts go.

    ``starts`` are the starts of the original texts, ``parts`` (texts x 3) the lengths of prefix,
    middle and suffix. Returns the starts of the transformed texts, those of their prefix, middle
    and suffix (a marker precedes each, except in plain texts) and the place of every byte.
    """
    moved = form > 0
    out = starts + np.append(0, np.cumsum(moved * 3 * MARK))
    prefix, middle, suffix = parts.T
    first = out[:-1] + MARK * moved
    places = np.stack([np.where(form == 2, first + suffix + MARK, first),
                       np.where(moved, first + prefix + suffix + 2 * MARK, first + prefix),
                       np.where(form == 2, first, np.where(moved, first + prefix + MARK, first + prefix + middle))],
                      axis=1)
    own = starts[:-1, None] + np.cumsum(parts, axis=1) - parts
    shifts = (places - own)[parts > 0]
    difference = np.zeros(starts[-1], np.int64)
    difference[own[parts > 0]] = np.diff(shifts, prepend=0)
    return out, places, np.arange(starts[-1]) + np.cumsum(difference)


def transform(texts: pa.Array, first_cut: np.ndarray, second_cut: np.ndarray, plain: np.ndarray,
              suffix_first: np.ndarray) -> dict[str, pa.Array]:
    """Transform a batch. A draw modulo the number of lines plus one says after how many to cut.

    Returns the columns n (lines), form, prefix_chars, middle_chars and output.
    """
    data, starts = _bytes(texts)
    begin, end = starts[:-1], starts[1:]
    newlines = np.flatnonzero(data == ord("\n"))
    before = np.searchsorted(newlines, starts)
    closed = np.diff(before)
    filled = end > begin
    lines = closed + (filled & (np.append(data, 0)[end - 1] != ord("\n")))
    cuts = np.sort(np.stack([first_cut, second_cut], axis=1) % (lines + 1)[:, None], axis=1)
    ends = np.append(newlines + 1, 0)  # where lines end
    at = [np.where(k == 0, begin, np.where(k <= closed, ends[np.minimum(before[:-1] + k - 1, len(newlines))], end))
          for k in cuts.T]
    marks = _marks(data)
    marked = np.searchsorted(starts, marks, side="right") - 1
    marked = marked[marks + MARK <= end[marked]]  # the others lie across two texts
    plain = plain | ~filled | np.isin(np.arange(len(begin)), marked)
    form = np.where(plain, 0, np.where(suffix_first, 2, 1))
    parts = np.stack([at[0] - begin, at[1] - at[0], end - at[1]], axis=1)

    out, places, where = _layout(starts, parts, form)
    moved = np.zeros(out[-1], np.uint8)
    moved[where] = data
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), places[form > 0].T):
        moved[place[:, None] - MARK + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return {"n": pa.array(lines.astype(np.int64)), "form": pa.array(FORMS[form], pa.string()),
            "prefix_chars": pa.array(chars[at[0]] - chars[begin], pa.int64(), mask=form == 0),
            "middle_chars": pa.array(chars[at[1]] - chars[at[0]], pa.int64(), mask=form == 0),
            "output": _strings(moved, out)}


def restore(outputs: pa.Array, form: np.ndarray) -> pa.Array:
    """The original texts of transformed ones, from their markers alone."""
    data, starts = _bytes(outputs)
    marks = _marks(data)
    text = np.searchsorted(starts, marks, side="right") - 1
    marks = marks[form[text] > 0].reshape(-1, 3)  # the middle's is the last of each text
    moved = form > 0
    sizes = np.diff(starts)
    parts = np.zeros((len(form), 3), np.int64)
    parts[:, 0] = np.where(moved, 0, sizes)
    lengths = np.stack([marks[:, 1] - marks[:, 0], marks[:, 2] - marks[:, 1], starts[1:][moved] - marks[:, 2]], axis=1) - MARK
    swapped = form[moved] == 2
    parts[moved] = np.stack([np.where(swapped, lengths[:, 1], lengths[:, 0]), lengths[:, 2],
                             np.where(swapped, lengths[:, 0], lengths[:, 1])], axis=1)
    original = np.append(0, np.cumsum(sizes - 3 * MARK * moved))
    return _strings(data[_layout(original, parts, form)[2]], original)


def _draw(seed: int, number: int) -> Column:
    """The numbered one of four 32-bit draws, fixed by the seed and the doc_id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key, 256), 1 + 8 * number, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Transform ``percent`` of ``docs`` (doc_id, text), ``suffix_first`` percent of those with
    the suffix in front.

    Returns doc_id, n (lines of the text), form (plain, psm for prefix, suffix, middle, or spm),
    prefix_chars and middle_chars (NULL in plain texts) and output. Texts that are empty, NULL or
    hold a marker stay plain, a NULL as an empty one. Repeated rows give equal results, a NULL
    doc_id draws like an empty one, and an empty table gives no rows.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                if some.num_rows:
                    found = transform(some["text"], *(some[c].to_numpy(zero_copy_only=False)
                                                      for c in ("first", "second", "plain", "spm")))
                    yield pa.RecordBatch.from_arrays([some["doc_id"], *(found[c] for c in _TEXTS.names[1:])],
                                                     schema=_TEXTS)

    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _draw(seed, 0).alias("first"),
                        _draw(seed, 1).alias("second"), (_draw(seed, 2) % 100 >= percent).alias("plain"),
                        (_draw(seed, 3) % 100 < suffix_first).alias("spm"))
    return drawn.mapInArrow(work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_texts(outputs: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, to results of :func:`fill_in_middle`."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch.rename_columns([*_TEXTS.names[:-1], "text"])):
                if some.num_rows:
                    form = pc.index_in(some["form"], pa.array(FORMS, pa.string())).to_numpy(zero_copy_only=False)
                    yield pa.RecordBatch.from_arrays([*some.columns, restore(some["text"], form)],
                                                     names=[*_TEXTS.names, "restored"])

    return outputs.select(*_TEXTS.names).mapInArrow(work, (
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, restored string"))
