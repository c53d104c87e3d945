"""Packing by several limits, the filter audit and fill-in-the-middle against plain versions.

All documents are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from quotehouse.llm import fill_in_middle, filter_audit, instruction_packing

SCHEMA = "doc_id long, text string, lang string, part string, form string, ids long, prompt string"


def made_up(spark):
    """Texts with repeats, symbols, capitals, markers and odd spaces; NULLs, copies, a repeated row."""
    r = random.Random(5)
    def words(n, pool=400):
        return " ".join(r.choice("abcdeéß漢") + str(r.randint(0, pool)) for _ in range(n))
    texts = [words(250), words(250, 3), words(30), words(220).upper() + " #", "a\nb\n\nc", "\n", "x\n<P>\ny", " a  b ",
             "<|endoftext|> a<|endoftext|>", "", None, words(5000), "é\n漢 &\nz\n", "one line", "<S", "P>\n<\nM>", "tab \t x"]
    texts += [words(r.randint(1, 400)) for _ in range(60)]
    rows = [(i, t, r.choice(["en", "de", None])) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i % 4], "de") for i in range(12)] + [(0, texts[0], rows[0][2]), (None, texts[0], "en")]
    return spark.createDataFrame([(*x, "own", "own", 1, "ask: " if x[0] and x[0] % 2 else None) for x in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return made_up(spark).coalesce(2).cache()


def vocabulary():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_every_id_of_every_example_lies_in_one_piece(docs):
    tokenizer = vocabulary()
    expected = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected[row.doc_id, np.array(ids, dtype="<u4").tobytes()] += 1
    pieces = instruction_packing.pack_examples(docs, os.environ["TOKENIZER_DIR"], 1).collect()
    sequences, found = defaultdict(list), defaultdict(dict)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id, p.doc_tokens].setdefault(p.start, []).append(p.ids)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(sum(n for _, n in places) < 2048 for places in sequences.values()) <= docs.rdd.getNumPartitions()
    whole = Counter()
    for (doc_id, _), parts in found.items():
        if all(len(copies) == 1 for copies in parts.values()):
            whole[doc_id, b"".join(parts[a][0] for a in sorted(parts))] += 1
    repeated = {0}
    assert {k: v for k, v in whole.items() if k[0] not in repeated} == {k: v for k, v in expected.items() if k[0] not in repeated}
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())


def test_sequences_keep_all_limits_at_once():
    r = random.Random(6)
    examples = [(i, n := r.randint(1, 300), r.randint(0, n)) for i in range(500)]
    limits = instruction_packing.Limits(tokens=256, segments=5, loss_tokens=100)
    taken, used = defaultdict(int), defaultdict(lambda: np.zeros(3))
    for i, start, length, sequence, offset in instruction_packing.pack(examples, limits, pool=32):
        assert start == taken[i] and offset == used[sequence][0]
        taken[i] += length
        used[sequence] += (length, 1, max(0, start + length - max(start, examples[i][2])))
    assert [taken[i] for i in range(500)] == [n for _, n, _ in examples]
    assert all((u <= limits).all() for u in used.values())
    fewest = max(sum(n for _, n, _ in examples) / 256, sum(n - p for _, n, p in examples) / 100)
    assert len(used) < 1.1 * fewest


def test_prompts_come_first_and_bear_no_loss(docs):
    limits = instruction_packing.Limits(loss_tokens=64)
    pieces = instruction_packing.pack_examples(docs.where("doc_id = 13"), os.environ["TOKENIZER_DIR"], 1, limits, "prompt").collect()
    ids = np.frombuffer(b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start)), "<u4")
    assert vocabulary().decode(ids[:-1].tolist()) == "ask: one line" and ids[-1] == 1


def audit_by_hand(rows, labels):
    def failures(row):
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        number = float("inf") if row.doc_id is None else row.doc_id
        earlier = any((o.text or "") == text and o.doc_id is not None and o.doc_id < number for o in rows)
        return {f for f, bad in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), earlier]) if bad}
    parts = defaultdict(list)
    for row in rows:
        parts[row.lang or ""].append((failures(row), labels.get(row.doc_id, (0, 0))))
    result = {}
    for part, own in parts.items():
        removed = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out, left = [x for x in left if f in x[0]], [x for x in left if f not in x[0]]
                removed[f] += len(out)
                result[part, "".join(order), step] = [
                    len(left), len(out), sum(f in x[0] for x in own) - len(out), sum(x[0] == {f} for x in own),
                    sum(x[1][0] == 1 for x in out), sum(x[1][1] == 1 for x in out)]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(removed[order[step - 1]])
    return result


def test_audit_equals_running_the_filters_in_every_order(spark, docs):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 110, 3)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(docs, table).collect()}
    assert found == audit_by_hand(docs.collect(), labels)


def moved_by_hand(doc_id, text, seed=7):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_moved_and_moved_back(docs):
    found = fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(docs)).collect()
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert Counter((r.doc_id, r.restored) for r in found) == texts
    assert (Counter(tuple(r)[:6] for r in found)
            == Counter({(i, *moved_by_hand(i, text)): n for (i, text), n in texts.items()}))


def test_any_batch_of_lines_is_restored():
    r = random.Random(7)
    for _ in range(300):
        texts = ["".join(r.choice("a\n\n<PSM>é") for _ in range(r.randint(0, 12))) for _ in range(r.randint(1, 9))]
        draws = np.array([r.randrange(2**32) for _ in range(2 * len(texts))]).reshape(2, -1)
        flags = np.array([r.random() < 0.3 for _ in range(2 * len(texts))]).reshape(2, -1)
        batch = pa.array(["skipped", *texts])[1:]
        found = fill_in_middle.transform(batch, *draws, *flags)
        form = np.array([["plain", "psm", "spm"].index(x) for x in found["form"].to_pylist()])
        assert fill_in_middle.restore(found["output"], form).to_pylist() == texts


def test_empty_tables_give_no_rows(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert instruction_packing.pack_examples(none, os.environ["TOKENIZER_DIR"], 1).count() == 0
    assert filter_audit.audit_filters(none, labels).count() == 0
    assert fill_in_middle.restored_texts(fill_in_middle.fill_in_middle(none)).count() == 0
