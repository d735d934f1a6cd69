"""Runs and vector codes against brute force, text quality on held-out texts. All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import codes, quality, runs
from panelcast.llm.queries import document_quality, run_digests, vector_codes


def runs_by_comparison(words, least, exponent):
    found = {}
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(least, exponent * q) and i > start:
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive_words(rng):
    words = []
    while len(words) < rng.randint(0, 150):
        words += rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 9)) * rng.choice([1, 1, 2, 3, 5])
    return words


@pytest.mark.parametrize("least, exponent", [(3, 3), (6, 3), (24, 3), (8, 4)])
def test_runs_equal_a_word_by_word_search(least, exponent):
    rng = random.Random(least)
    for _ in range(200):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 5))]
        found, keeps = runs.find_runs(texts, least, exponent)
        for words, got, keep in zip(texts, found, keeps):
            want = runs_by_comparison(words, least, exponent)
            assert sorted(got) == want
            assert keep.tolist() == [not any(s + q <= i < s + n for s, n, q in want)
                                     for i in range(len(words))]


def test_runs_of_odd_and_very_long_texts(spark):
    line = " ".join(f"w{k}" for k in range(10))
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t", 0), (4, "x " * 300_000, 0), (None, "a b", 0),
            (5, "start " + f"{line}\n" * 4 + "end", 0), (5, "start " + f"{line}\n" * 4 + "end", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["id"]: r for r in found}
    assert all(by_id[k]["runs"] == [] and by_id[k]["collapsed"] == "" for k in (1, 2, 3))
    assert by_id[None]["collapsed"] == "a b"
    assert [tuple(r) for r in by_id[4]["runs"]] == [(0, 300_000, 1)] and by_id[4]["collapsed"] == "x"
    assert [tuple(r) for r in by_id[5]["runs"]] == [(1, 40, 10)]
    assert by_id[5]["collapsed"] == f"start {line} end"
    top = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert (top[5]["start"], top[5]["exponent_milli"], top[1]["start"]) == (1, 4000, None)
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def test_most_repeated_run_is_chosen_by_its_exact_exponent(spark):
    three, four = [f"a{k}" for k in range(8)], [f"b{k}" for k in range(7)]
    text = " ".join(three * 3 + ["x"] + four * 4 + ["y"] + [f"c{k}" for k in range(7)] * 4)
    row = run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (3, 25, 28, 7)


def test_tree_search_finds_the_nearest_entry_and_breaks_ties_low():
    rng = np.random.default_rng(0)
    for size in (1, 2, 5, 16, 40):
        entries = rng.integers(-3, 4, (size, 3))
        rows = rng.integers(-4, 5, (3000, 3))
        away = ((rows[:, None] - entries[None]) ** 2).sum(-1)
        found, best = codes.nearest(rows, entries, codes.grow_tree(entries))
        assert (found == away.argmin(axis=1)).all() and (best == away.min(axis=1)).all()


def brute_codes(vectors, rounds=6):
    x = np.floor(np.array([v for _, v in sorted(vectors)], float) * codes.SCALE).astype(int)
    x = x.reshape(len(vectors), 8, -1)
    books = [x[:16, k].copy() for k in range(8)]
    for turn in range(rounds + 1):
        away = [((x[:, k][:, None] - books[k][None]) ** 2).sum(-1) for k in range(8)]
        for k in range(8):
            for e in range(len(books[k])):
                own = x[away[k].argmin(1) == e, k]
                if turn < rounds and len(own):
                    books[k][e] = own.sum(0) // len(own)
    return (np.array([a.argmin(1) for a in away]).T, sum(a.min(1) for a in away), np.array(books))


def test_codes_equal_brute_force_and_leave_out_unusable_vectors(spark):
    rng = random.Random(2)
    good = [(k, [rng.gauss(0, 0.3) for _ in range(16)]) for k in range(300)]
    good += [(k + 300, good[k][1]) for k in range(40)]
    odd = [(900, None), (901, [None] + [0.1] * 15), (902, [float("nan")] * 16),
           (903, [float("inf")] * 16)]
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in good + odd],
                                  "vec_id long, embedding array<double>, label string, code int")
    books = codes.fit_codebooks(table.repartition(5))
    found, error, want = brute_codes(good)
    assert (books == want).all()
    got = sorted(codes.encode_vectors(table, books).collect())
    assert [(r["id"], list(r["code"]), r["error"]) for r in got] == [
        (k, found[k].tolist(), error[k]) for k in range(340)]
    none = codes.fit_codebooks(table.limit(0))
    assert codes.encode_vectors(table.limit(0), none).count() == 0


def test_summed_errors_cover_equal_labels(spark, data_root):
    rows = vector_codes(spark, f"{data_root}/odd").collect()
    labels = {r["vec_id"]: r["label"] for r in spark.read.parquet(
        f"{data_root}/odd/embeddings.parquet").select("vec_id", "label").collect()}
    sums = {}
    for r in rows:
        sums[labels[r["vec_id"]]] = sums.get(labels[r["vec_id"]], 0) + r["error"]
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] for r in rows)


def test_pair_weights_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    x, factors = rng.normal(size=(5, 7)), rng.normal(size=(7, 3))
    model = quality.QualityModel(0.5, rng.normal(size=7), factors, ())
    want = [0.5 + row @ model.weights + sum(row[i] * row[j] * factors[i] @ factors[j]
                                           for i in range(7) for j in range(i)) for row in x]
    assert np.allclose(quality.machine(x, model), want)


def test_quality_is_learned_and_holds_for_other_texts(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = document_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out")
    right = rows.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9


def test_quality_of_odd_texts_and_labels(spark):
    docs = spark.createDataFrame(
        [(1, None, None, "x"), (2, "", 0, "x"), (3, "a b " * 200_000, 5, "x"), (3, "a", 5, "x"),
         (None, "b", -4, "x")], "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.fit_quality(docs, known)
        scores = quality.score_quality(docs, model).collect()
        assert len(scores) == 5 and all(0 <= r["score"] <= 1 for r in scores)
    assert quality.score_quality(docs.limit(0), model).count() == 0
