"""Every text operator on small made-up documents, odd rows included, and its exact rules."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from quotehouse.llm import (importance, language_id, mixing, neighbours, packing, quality_rules, sharding,
                            simhash_dedup, suffix_dedup, token_files)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


def made_up_documents(spark):
    """Random words; a shared passage, near and exact copies, NULLs and a repeated row."""
    r = random.Random(3)
    words = lambda n: " ".join(r.choice("abcdefgh") + r.choice("aeiou") + str(r.randint(0, 99)) for _ in range(n))
    passage, base = words(60), words(300)
    rows = [(i, words(80) + " " + passage + " " + words(40), "en", "a") for i in range(4)]
    rows += [(10, base, "en", "b"), (11, base, "en", "b"), (12, base + " end", "en", "b")]
    rows += [(20, None, None, None), (21, "", "en", "a"), (22, " \n\t", "en", None), (None, words(90), "en", "a"),
             (23, words(20_000), "en", "c"), (10, base, "en", "b"), (24, "$$ ##", None, "c")]
    return spark.createDataFrame([(*x, len(x[1] or ""), "own", "own") for x in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return made_up_documents(spark).coalesce(2).cache()


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_all(spark, docs):
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 0), (10, 0, 0), (None, None, None)],
                                   "doc_id long, quality int, toxic int")
    tokens = token_files.write_tokens(docs, file("word_bpe_49k.json"), 2)
    return {"rules": quality_rules.judge_documents(docs, labels), "near": simhash_dedup.near_duplicates(docs),
            "languages": language_id.identify_languages(docs, file("byte_bpe_multi_50k.tiktoken")),
            "mix": mixing.words_taken(mixing.mix_sources(docs)), "tokens": token_files.read_documents(tokens),
            "resampling": importance.fit_resampler(docs, labels).scores, "shards": sharding.shard_documents(docs, 4)}


def test_every_row_has_a_result_and_empty_tables_have_none(spark, docs):
    for name, result in run_all(spark, docs).items():
        assert result.count() == docs.count(), name
    for name, result in run_all(spark, docs.limit(0)).items():
        assert result.count() == 0, name
    assert suffix_dedup.repeated_passages(docs.limit(0)).count() == 0
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_passages_are_found_whole_and_cut_once(docs):
    found = [r for r in suffix_dedup.repeated_passages(docs).collect() if r["doc_id"] in (1, 2, 3)]
    assert {(r["doc_id"], r["first_word"], r["n_words"], r["from_doc_id"]) for r in found} == \
        {(i, 80, 60, 0) for i in (1, 2, 3)}
    left = suffix_dedup.without_repeats(docs)
    assert left.columns == docs.columns
    sizes = {r["doc_id"]: len((r["text"] or "").split()) for r in left.collect()}
    assert (sizes[0], sizes[1], sizes[23]) == (180, 120, 20_000) and 11 not in sizes


def test_a_run_of_equal_words_is_found_over_all_partitions(spark):
    # Made-up texts of one word: all suffixes are equal and fill several sorted partitions.
    docs = spark.createDataFrame([(1, "la " * 60), (2, "la " * 5000)], "doc_id long, text string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = suffix_dedup.repeated_passages(docs).collect()
    finally:
        spark.conf.set(merging, before)
    assert [(r["doc_id"], r["first_word"], r["n_words"], r["from_doc_id"]) for r in found] == [(2, 0, 5000, 1)]


def test_near_duplicates_keep_one_of_each(docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicates(docs).collect()}
    assert groups[11] == groups[12] == 10 and groups[20] == groups[21] == groups[22] == 20
    kept = simhash_dedup.one_of_each(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(10) == 1 and 11 not in ids and None in ids


def test_groups_of_fingerprints_equal_brute_force():
    r = np.random.default_rng(1)
    points = np.unique(np.concatenate([r.integers(0, 2**63, 300).astype(np.uint64)] * 2)
                       ^ np.uint64(1) * r.integers(0, 16, 600).astype(np.uint64))
    groups = [{int(a), *map(int, rest)} for a, rest in simhash_dedup.close_groups(points, 4)]
    linked = {int(p) for p in points if (np.bitwise_count(points ^ p) <= 4).sum() > 1}
    assert set().union(*groups) == linked and sum(map(len, groups)) == len(linked)
    tree = simhash_dedup.build_tree(points, 8)
    leaves = [set(own) for _, own in simhash_dedup.leaves_of(points, tree, 4)]
    for i, j in np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 4):
        assert any(i in leaf and j in leaf for leaf in leaves)


def test_toxic_and_poor_texts_are_not_sampled(spark):
    # Made-up texts: good ones, symbol junk, and good ones with invented insults.
    r = random.Random(8)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    def text(i):
        own = r.choices(words, k=150)
        if i % 5 == 1:
            own[20], own[90] = "vorkelhund", "du vorkelwicht"
        return " ".join(w + "$%" for w in own) if i % 5 == 2 else " ".join(own)
    docs = spark.createDataFrame([(i, text(i)) for i in range(1500)] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 2), int(i % 5 == 1)) for i in range(750)],
                                   "doc_id long, quality int, toxic int")
    kept = {x["doc_id"] for x in importance.fit_resampler(docs, labels).keep(docs).collect()}
    assert not any(i % 5 in (1, 2) for i in kept) and len(kept) > 0.97 * 900


def test_a_language_with_few_of_many_labels_gets_its_cutoffs(spark):
    labels = spark.range(2_000_000).selectExpr("id AS doc_id", "int(id % 20 > 0) AS quality")
    measures = spark.range(1000).selectExpr(
        "id AS doc_id", "'xx' AS stratum", "100L AS n_words", "500L AS word_chars", "if(id % 20 = 0, 60L, 0L) AS n_symbols",
        "0L AS n_dup_lines", "0L AS n_repeat_words", "9L AS n_lines", "false AS base_failed")
    found = quality_rules.safe_cutoffs(measures, labels).collect()
    assert [tuple(r) for r in found] == [("xx", "n_symbols / n_words", 0.5)]


def test_binomial_tail_equals_the_full_sum(spark):
    cases = [(0, 0), (0, 700), (1, 700), (9, 1500), (80, 9000), (950, 100_000), (99_500, 10_000_000)]
    def exact(hits, n):
        logs = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01)
                + (n - i) * math.log(0.99) for i in range(hits + 1))
        return math.fsum(map(math.exp, logs)) if n else 1
    found = spark.createDataFrame(cases, "h long, n long").select("h", "n", quality_rules.binomial_tail("h", "n", 0.01)).collect()
    assert all(p == pytest.approx(exact(h, n), rel=1e-5) for h, n, p in found)


def test_mix_meets_its_targets(docs):
    rows = mixing.words_taken(mixing.mix_sources(docs)).collect()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    assert mixing.target_sizes([100, 10], [1, 5]) == [80.0, 30.0]
    turns = mixing.permuted(np.arange(37), np.full(37, 37), np.full(37, 5))
    assert sorted(turns) == list(range(37))


def test_packing_holds_every_word_once(docs):
    pieces = packing.pack_documents(docs, with_text=True).toPandas()
    assert pieces["n_words"].sum() == sum(len((r["text"] or "").split()) for r in docs.collect())
    assert [len((t or "").split()) for t in pieces["text"]] == pieces["n_words"].tolist()
    used = pieces.groupby("sequence_id").agg(n=("n_words", "sum"), c=("capacity", "max"))
    assert (used.n <= used.c).all() and set(used.c) <= set(packing.CAPACITIES)


def test_equal_texts_share_a_shard(docs):
    rows = sharding.shard_documents(docs, 4).toPandas()
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert max(sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10)) == 1


def test_tokens_are_read_at_random_and_equal_the_tokenizer(spark, docs, tmp_path):
    ids = np.random.default_rng(2).integers(0, 70_000, 3000).astype(np.uint32)
    name = token_files.write_file(str(tmp_path), [1, None], np.array([0, 1000]), ids)
    stored = token_files.TokenFile(f"{tmp_path}/{name}")
    assert (stored.tokens(0, 3000) == ids).all() and stored.tokens(1777, 1778) == ids[1777]
    encoder = token_files.WordEncoder(file("word_bpe_49k.json"))
    texts = ["It's İX ΑΣ. é á!., b?! x.\" 12.5% \x1c a <|endoftext|> don't.", "", "a,b. c,, ..", " a.'s b!'t\n", "x.\u0301 y;\u0338z"]
    found, many = encoder.encode(pa.array([*texts, None]))
    wanted = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert found.tolist() == sum(wanted, []) and many.tolist() == [*map(len, wanted), 0]


def test_neighbours_equal_brute_force(spark):
    r = np.random.default_rng(4)
    vectors = r.normal(size=(400, 8))
    vectors[50:90] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    near = {(x["query_id"], x["rank"]): x["vec_id"] for x in found.collect()}
    assert [near[0, k] for k in range(1, 11)] == list(range(50, 60))
    assert len(near) == 40
