"""Corpus operators against brute force, round trips and held-out texts. All texts are made up."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import blocks, chat, decontaminate, embeddings, language, language_model, mixing
from panelcast.llm import passages, secrets, sharding, simhash
from panelcast.llm.components import block_labels, connected_components

DOCS = "doc_id long, text string, lang string, source string, copy int"


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, near-copied, blank, null, very long and repeated documents."""
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += texts[:10] + [t + " more" for t in texts[10:20]] + [None, "", " \n ", "1234 !?"]
    texts += [words(rng, 30_000)]
    rows = [(k, t, "xx", None if k % 9 == 0 else f"s{k % 3}", 7) for k, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def groups_of(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    links += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(40)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = groups_of(links, {x for link in links if link[0] != link[1] for x in link})
    assert {r["node"]: r["component"] for r in found} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bit_planes_count_distances_exactly():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, k, replace=False))
                      for k in rng.integers(0, 9, 200)], dtype=np.uint64)
    prints = base[rng.integers(0, 40, 200)] ^ flips
    away = np.bitwise_count(prints[:, None] ^ prints[None, :])
    for radius in (0, 3, 4, 7):
        assert (simhash.link_matrix(prints, radius) == (away <= radius)).all()


def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 4)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in found if r["doc_id"] is not None}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups_of(links, prints)
    assert all(r["component_id"] == want[r["doc_id"]] for r in found if r["doc_id"] is not None)
    assert sum(want[k] == 80 for k in want) >= 3  # null and blank texts link to each other


def test_near_links_lose_no_pair_of_close_fingerprints(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5)))
              for b in base for _ in range(20)}
    nodes = [(k, p - 2**64 if p >> 63 else p) for k, p in enumerate(sorted(prints))]
    links = simhash.near_links(spark.createDataFrame(nodes, "node long, fingerprint long"))
    got = groups_of([tuple(r) for r in links.collect()], range(len(nodes)))
    ordered = sorted(prints)
    pairs = [(a, b) for a in range(len(ordered)) for b in range(a)
             if (ordered[a] ^ ordered[b]).bit_count() <= 4]
    assert got == groups_of(pairs, range(len(nodes)))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(k, words(rng, 30, letters), lang, None, None) for k in range(200)
            for lang, letters in [(("aa", "abcdefg"), ("bb", "defghij"))[k % 2]]]
    rows += [(900, None, "aa", None, None), (901, "12 !", None, None, None)]
    df = spark.createDataFrame(rows, DOCS)
    model = language.fit_languages(df, F.col("doc_id") < 100, examples=20)
    found = {r["doc_id"]: r for r in language.identify_languages(df, model).collect()}
    assert all(found[r[0]]["lang_pred"] == r[2] for r in rows[100:200])
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    nothing = language.fit_languages(df, F.lit(False))
    assert language.identify_languages(df, nothing).select("lang_pred").distinct().count() == 1


def test_leaks_are_found_despite_substitutions(spark):
    rng = random.Random(4)
    items = [words(rng, 40) for _ in range(5)]
    changed = [w if k % 10 != 4 else "other" for k, w in enumerate(items[1].split())]
    rows = [(0, f"{words(rng, 50)} {items[0].upper()}\n{words(rng, 9)}"), (1, " ".join(changed)),
            (2, words(rng, 400)), (3, None), (4, ""), (5, " ".join(items[2].split()[:6])),
            (6, items[3] + " " + items[4]), (6, items[3])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)) + [(9, None), (10, "too short")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["overlap"]
             for r in decontaminate.find_leaks(df, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (6, 3), (6, 4)}
    assert found[0, 0] == 1 and 0.8 <= found[1, 1] < 1
    assert decontaminate.find_leaks(df.limit(0), bench).count() == 0


def test_leaks_of_parts_of_an_item_are_found(spark):
    rng = random.Random(14)
    long, short, eight = words(rng, 60), words(rng, 20), words(rng, 8)
    rows = [(0, f"{words(rng, 40)} {' '.join(long.split()[20:46])} {words(rng, 40)}"),
            (1, " ".join(short.split()[1:]) + " " + words(rng, 40)),
            (2, f"{words(rng, 40)} {' '.join(short.split()[:-2])}"), (3, f"{words(rng, 9)} {eight} {words(rng, 9)}"),
            (4, f"{words(rng, 40)} {' '.join(long.split()[20:29])} {words(rng, 40)}")]
    bench = spark.createDataFrame([(0, long), (1, short), (2, eight)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert {tuple(r) for r in found.collect()} == {(0, 0, 1.0), (1, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0)}


def test_repetitions_follow_the_poisson_distribution(spark):
    rows = spark.range(40_000)
    for mean in (0.0, 0.7, 3.0, 1200.0):
        n = rows.select(mixing.repetitions(F.lit(mean), 1, F.col("id")).alias("n"))
        got = n.agg(F.avg("n"), F.var_pop("n"), F.avg((F.col("n") == 0).cast("int"))).first()
        assert abs(got[0] - mean) < 5 * math.sqrt(mean / 40_000) + 1e-9
        assert abs(got[1] - mean) <= 0.05 * mean
        assert abs(got[2] - math.exp(-mean)) < 0.02


def test_mix_meets_its_weights_and_can_be_repeated(spark):
    rows = [(k, "x" * 99, "xx", "big" if k % 10 else "small", 3) for k in range(20_000)]
    df = spark.createDataFrame(rows, DOCS)
    rates = mixing.repetition_rates(df, {"big": 1, "small": 1})
    mixed = mixing.mix_sources(df, rates)
    share = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(share["big"] / sum(share.values()) - 0.5) < 0.02
    assert abs(sum(share.values()) - 20_000) < 800
    assert mixed.columns == df.columns and mixed.exceptAll(mixing.mix_sources(df, rates)).count() == 0
    assert mixing.mix_sources(df, mixing.repetition_rates(df, {"none": 1})).count() == 0


def test_joining_sources_in_parts_gives_the_same_mix(spark, docs, monkeypatch):
    rates = mixing.repetition_rates(docs)
    whole = mixing.mix_sources(docs, rates)
    monkeypatch.setattr(mixing, "SENT_SOURCES", 0)
    parts = mixing.mix_sources(docs, rates)
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, docs):
    found = sharding.assign_shards(docs, F.col("text"), F.col("doc_id"), 4).toPandas()
    assert len(found) == docs.count()
    sizes = found.groupby("shard").slot.agg(["count", "min", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and found.groupby("shard").slot.nunique().eq(sizes["count"]).all()
    assert sharding.assign_shards(docs.limit(0), F.col("text"), F.col("doc_id"), 4).count() == 0


def test_one_more_shard_moves_few_rows():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(-2**63, 2**63 - 1, 50_000))

    def shards(n):
        places, owners = sharding.ring(n)
        loads = np.bincount(np.searchsorted(places, keys), minlength=len(places) + 1)
        out = np.zeros(len(keys), dtype=int)
        for start, rows, shard, _ in sharding.fill_shards(loads, owners, n):
            out[start:start + rows] = shard
        return out

    assert (shards(40) != shards(41)).mean() < 0.35


def test_chats_of_all_layouts_come_back_whole(spark):
    odd = "a </turn>\n<turn user> & &lt; \\ é🙂"
    import json
    records = [{"messages": [{"role": "user", "content": odd}, {"role": "assistant", "content": "b"}]},
               {"conversations": [{"from": "human", "value": odd}, {"from": "gpt", "value": "b"}]},
               {"prompt": odd, "completion": "b"}, {"instruction": odd, "output": "b"},
               {"instruction": odd, "input": "", "output": "b"}, {"unknown": 1}]
    df = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)] + [(9, None), (8, "{")],
                               "id long, record string")
    turns = chat.canonical_turns(df)
    assert {r["id"] for r in turns.where("layout is null").collect()} == {5, 8, 9}
    rows = turns.select("id", F.posexplode("turns").alias("place", "t")).select("id", "place", "t.*")
    chats = chat.format_chats(rows, "id", ["place"])
    read = chats.select("id", chat.read_turns(F.col("formatted")).alias("turns"),
                        chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in read.collect():
        assert [tuple(t) for t in r["turns"]] == [("user", odd), ("assistant", "b")] and r["loss"] == "b"


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 60)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    x = (base[rng.integers(0, 40, 400)] + rng.normal(size=(400, 8)) * rng.choice([0, .2, .4], (400, 1)))
    x, label = x.astype(np.float32), rng.integers(0, 2, 400)
    rows = [(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(x, label))]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [None] * 8, 1), (903, [math.nan] * 8, 1),
             (904, rows[0][1], None), (905, [1.0], 1)]
    found = embeddings.near_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int")).toPandas().set_index("vec_id").sort_index()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert (found.n_links[:400].to_numpy() == linked.sum(axis=1)).all()
    assert (found.component_id[:400].to_numpy() == block_labels(linked)).all()
    assert (found.n_links[400:] == 0).all() and found.kept[400:].all()


def test_scores_count_every_word_and_add_up_to_one(spark, docs):
    rows = docs.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 3 != 0).alias("train"))
    found = language_model.score_texts(rows).collect()
    tokens = [(r["id"], (r["text"] or "").encode().lower().split() + [b"\n"], r["train"]) for r in rows.collect()]
    count = Counter(w for _, ws, train in tokens if train for w in ws)
    total, different = sum(count.values()), len(count)
    want = Counter((i, len(ws), sum(count[w] > 0 for w in ws), round(sum(
        math.log10((count[w] + 1) / (total + different + 1)) for w in ws), 4)) for i, ws, _ in tokens)
    assert want == Counter((r["id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found)


def test_every_repeated_run_of_words_counts_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_TOKENS", 60_000)
    rng = random.Random(12)
    names = [words(rng, 1) for _ in range(3000)]
    texts = [" ".join(names[int(3000 * rng.random() ** 3)] for _ in range(1000)) for _ in range(320)]
    rows = [(k, t, k % 8 != 0) for k, t in enumerate(texts)]
    found = language_model.score_texts(spark.createDataFrame(rows, "id long, text string, train boolean"))
    runs = [Counter() for _ in range(4)]
    for _, text, train in rows:
        ws = text.split() + ["\n"]
        for n in (1, 2, 3) if train else ():
            runs[n].update(zip(*(ws[k:] for k in range(n))))
    total, different = sum(runs[1].values()), len(runs[1])
    after = {}
    for n in (2, 3):
        for run, count in runs[n].items():
            if count >= 2:
                after.setdefault(run[:-1], []).append(count - 0.5)

    def chance(run):
        if len(run) == 1:
            return (runs[1][run] + 1) / (total + different + 1)
        count, taken = runs[len(run) - 1][run[:-1]], sum(after.get(run[:-1], []))
        if run[:-1] not in after:
            return chance(run[1:])
        own = runs[len(run)][run] - 0.5 if runs[len(run)][run] >= 2 else 0
        return (own + (count - taken) * chance(run[1:])) / count

    for context in list(after)[:3] + list(after)[-3:]:
        assert abs(sum(chance((*context, *w)) for w in [*runs[1], ("never seen",)]) - 1) < 1e-9
    got = {r["id"]: r["score"] for r in found.collect()}
    for k, text, _ in rows[:24]:
        ws = text.split() + ["\n"]
        want = sum(math.log10(chance(tuple(ws[max(0, i - 2):i + 1]))) for i in range(len(ws)))
        assert abs(got[k] - want) < 1e-6


def test_shared_passages_are_found_and_others_left_alone(spark, docs):
    rng = random.Random(8)
    shared = words(rng, 50).split()
    rows = [(k, words(rng, 40 + k) + "\n" + "\n".join([" ".join(shared[:20]), " ".join(shared[20:])])
             + " " + words(rng, 30)) for k in range(6)]
    rows += [(50 + k, words(rng, 200)) for k in range(10)] + [(70, " ".join(["same words again"] * 80)), (71, None)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(6))
    assert {r["doc_id"] for r in found if r["n_removed"] == 0} == {0}
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_every_word_of_a_shared_passage_is_marked(spark):
    rng = random.Random(18)
    rows, want = [], {}
    for k in range(60):
        shared, before = words(rng, 18 + 3 * k), rng.randint(0, 40)
        rows += [(k, f"{words(rng, 30)} {shared} {words(rng, 30)}"),
                 (100 + k, f"{words(rng, before)}\n{shared}\n{words(rng, 20)}")]
        want[k], want[100 + k] = [(30, 18 + 3 * k, False)], [(before, 18 + 3 * k, True)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r["doc_id"]: [(p["start"], p["length"], p["removed"]) for p in r["passages"]]
            for r in found.collect()} == want


def test_near_copies_are_found_whole(spark):
    rng = random.Random(19)
    rows, want = [], {}
    for k in range(100):
        size = 50 + k % 12
        shared = words(rng, size).split()
        near = shared[:size // 2] + ["changed"] + shared[size // 2 + 1:]
        runs = [{tuple(t[i:i + 5]) for i in range(size - 4)} for t in (shared, near)]
        assert 0.8 <= len(runs[0] & runs[1]) / len(runs[0] | runs[1]) < 0.85
        rows += [(k, f"{words(rng, 30)} {' '.join(shared)} {words(rng, 30)}"),
                 (100 + k, f"{words(rng, 9)} {' '.join(near)} {words(rng, 20)}")]
        want[k], want[100 + k] = [(30, size, False)], [(9, size, True)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r["doc_id"]: [(p["start"], p["length"], p["removed"]) for p in r["passages"]]
            for r in found.collect()} == want


def test_passages_cover_what_a_search_of_all_pairs_finds(spark):
    rng = random.Random(20)
    phrases = [words(rng, rng.randint(3, 40)).split() for _ in range(40)]
    texts = {k: sum(rng.choices(phrases, k=rng.randint(1, 12)), []) for k in range(80)}
    size = passages.PARAGRAPH
    having = {}
    for k, text in texts.items():
        for i in range(len(text) - size + 1):
            having.setdefault(tuple(text[i:i + size]), set()).add(k)
    want = {k: {i + j for i in range(len(text) - size + 1) if len(having[tuple(text[i:i + size])]) > 1
                for j in range(size)} for k, text in texts.items()}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc_id long, text string")
    found = passages.repeated_passages(docs.repartition(5), similarity=2.0).collect()
    got = {r["doc_id"]: {p["start"] + j for p in r["passages"] for j in range(p["length"])} for r in found}
    assert got == {k: v for k, v in want.items() if v}


def test_passages_that_overlap_in_a_document_are_one_group(spark):
    text = words(random.Random(21), 100).split()
    for third, groups in ((text[50:], 2), (text[30:80], 1)):
        rows = [(1, " ".join(text[:40])), (2, " ".join(text[20:80])), (3, " ".join(third))]
        found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r["doc_id"] for r in found} == {1, 2, 3}
        assert len({p["passage"] for r in found for p in r["passages"]}) == groups


def test_text_that_repeats_itself_is_one_passage(spark):
    line = words(random.Random(22), 7)
    rows = [(k, f"begin{k} " + f"{line} " * (20 + k) + f"end{k}") for k in range(4)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [(p["start"], p["length"], p["removed"]) for p in r["passages"]] for r in found} == {
        k: [(1, 7 * (20 + k), k > 0)] for k in range(4)}
    assert len({p["passage"] for r in found for p in r["passages"]}) == 1


def test_passages_of_an_id_with_several_texts(spark):
    rng = random.Random(9)
    shared = words(rng, 60).split()
    near = [w if k != 30 else "other" for k, w in enumerate(shared)]
    rows = [(1, " ".join(shared)), (1, words(rng, 25)), (1, "short"), (1, None), (2, " ".join(near)),
            (3, words(rng, 90))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {1, 2}


def test_assigned_credentials_of_any_form_are_candidates():
    # All credentials here are made up for the test.
    texts = {'password = "ab!c&d 9"': "ab!c&d 9", "DB_PASSWORD=hunter!2&x": "hunter!2&x", "pwd: x": "x",
             "api_key: 'onlyletters'": "onlyletters", "Authorization: Bearer abc.def": "abc.def",
             '"Authorization": "Bearer abcdefgh"': "abcdefgh", "AWS_ACCESS_KEY_ID=MADEUPKEY": "MADEUPKEY",
             "the token=0123456789abcdef0123.": "0123456789abcdef0123"}
    for text, value in texts.items():
        assert [text[a:b] for a, b in secrets.candidate_spans(text)] == [value]
    habits = secrets.learn_habits(["some plain words"])
    assert all(np.isfinite(secrets.features(v, "", "", "", habits)).all() for v in texts.values())
    assert secrets.candidate_spans("nothing is assigned here") == []


def test_forest_tells_secrets_from_checksums(spark):
    rng = random.Random(6)

    def text(k):
        value = hashlib.sha1(str(k).encode()).hexdigest()
        name = 'api token = "' if k % 2 else "merged commit "
        return f"{words(rng, 12)} {name}{value} {words(rng, 12)}"

    df = spark.createDataFrame([(k, text(k), "src/app") for k in range(300)] + [(999, None, None)],
                               "doc_id long, text string, source string")
    found = secrets.find_candidates(df).withColumn("is_secret", F.col("id") % 2 == 1)
    model, habits = secrets.train_filter(found.where("id < 150"), trees=10)
    held = secrets.find_secrets(df.where("doc_id >= 150"), model, habits).collect()
    assert len(held) == 150
    assert sum(r["is_secret"] == (r["id"] % 2 == 1) for r in held) >= 145


def test_texts_without_any_language_label_are_kept(spark):
    rows = [(1, "some text", None, "s", 1), (2, None, None, "s", 1), (3, "12 !", None, "s", 1), (4, "été", None, "s", 1)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_different_texts_of_one_id_are_both_kept(spark):
    rng = random.Random(21)
    one, two = words(rng, 200), words(rng, 200)
    rows = [(k, t, "xx", "s", 1) for k, t in [(1, one), (1, two), (1, one), (7, two), (None, one), (None, words(rng, 90))]]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, one), (1, two), (0, rows[-1][1])])
