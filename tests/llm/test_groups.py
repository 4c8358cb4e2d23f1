"""Operators on whole tables: near-duplicates, search, mixing, tool calls, toxicity."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from launchlift.llm import lattice, metric_tree, mixture, simhash, token_counts, tool_calls, toxicity
from launchlift.llm.components import connected_components


def reachable(n: int, linked) -> list[int]:
    """The smallest item that each item reaches."""
    lowest = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(n):
                if linked(a, b) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, i) for i in range(1001, 1300)]
    found = connected_components(spark.createDataFrame(path + star + [(7, 7)], "a long, b long"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1000 for i in range(1000, 1300)}


def naive_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark):
    dice = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(dice.choice(words, 120)) for _ in range(12)]
    texts = base + [t.replace(" ", "  ", 3) for t in base[:4]] + [t + " end" for t in base[:6]] + ["", None, " \n"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, base[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [naive_fingerprint(t or "") for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    want = reachable(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert got[None].component_id == 0


def test_shards_lose_no_link():
    dice = np.random.default_rng(2)
    prints = dice.integers(0, 2**63, 3000).astype(np.uint64)
    near = prints[:1500] ^ (np.uint64(1) << dice.integers(0, 64, 1500).astype(np.uint64))
    prints = np.unique(np.concatenate([prints, near]))
    tree, leaves = simhash.fit_tree(prints[::9], 3, 4)
    assert leaves == 16
    homes = [set() for _ in prints]
    for leaf, at in simhash.route(tree, prints, 3):
        for i in at:
            homes[i].add(leaf)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    assert all(homes[i] & homes[j] for i, j in zip(a, b))


def crowded_fingerprints() -> np.ndarray:
    """Random fingerprints, some with a near partner, and two crowds that differ in a few bits."""
    dice = np.random.default_rng(6)
    prints = dice.integers(0, 2**63, 1500).astype(np.uint64)
    flips = (np.uint64(1) << dice.integers(0, 64, (4, 900)).astype(np.uint64)).cumsum(axis=0, dtype=np.uint64)
    return np.unique(np.concatenate([prints, prints[:900] ^ flips[2], prints[0] ^ flips[3], prints[1] ^ flips[1]]))


def lowest_reachable(prints: np.ndarray, bits: int = 3) -> list[int]:
    linked = np.bitwise_count(prints[:, None] ^ prints) <= bits
    lowest = np.arange(len(prints))
    while True:
        new = np.where(linked, lowest, len(prints)).min(axis=1)
        if (new == lowest).all():
            return prints[lowest].tolist()
        lowest = new


def test_links_within_a_shard_connect_all_that_is_connected():
    prints = crowded_fingerprints()
    moved, root = simhash.local_links(prints, 3)
    found = prints.copy()
    found[moved] = prints[root]
    assert found.tolist() == lowest_reachable(prints)


@pytest.mark.parametrize("shard_rows", [simhash.SHARD_ROWS, 60])
def test_links_are_the_same_however_shards_are_cut(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    prints = crowded_fingerprints()
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    root, place = np.arange(len(prints)), {int(p): i for i, p in enumerate(prints.view(np.int64))}
    links = simhash.fingerprint_links(rows, 3).collect()
    simhash.unite(root, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    assert prints[root].tolist() == lowest_reachable(prints)


def test_a_fingerprint_has_few_copies_at_every_size(spark):
    for count in (20_000, 200_000):
        rows = spark.range(count).select(F.xxhash64("id").alias("print"))
        copies = simhash.deal_to_shards(rows, 3)[0].count() / count
        assert 2 < copies < 5


def test_similar_vectors(spark):
    dice = np.random.default_rng(3)
    base = dice.normal(size=(60, 16))
    near = np.repeat(base[:20], 3, axis=0) + dice.normal(scale=0.02, size=(60, 16))
    x = np.concatenate([base, near, base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2, 0) for i, v in enumerate(x)]
    odd = [(200, None, 1, 0), (201, [0.0] * 16, 1, 0), (202, [float("nan")] * 16, 1, 0), (203, [None] * 16, 1, 0),
           (204, x[0].tolist(), None, 0), (205, [], 1, 0), (None, x[0].tolist(), 0, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>, label int, n_links int")
    got = {r.vec_id: r for r in lattice.similar_vectors(table).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (u @ u.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == reachable(len(x), lambda a, b: linked[a, b])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 206))
    assert len(got) == len(x) + 7


@pytest.mark.parametrize("size", [0, 1, 7, 900])
def test_top_inner_products(spark, monkeypatch, size):
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", 200)
    monkeypatch.setattr(metric_tree, "SAMPLE_ROWS", 40)
    dice = np.random.default_rng(4)
    x = dice.integers(-5, 6, (size, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None)] * bool(size)
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = metric_tree.top_inner_products(table, F.col("vec_id") % 50 == 0, k=10).collect()
    want = set()
    for q in range(0, size, 50):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(size), -scores)) if i != q][:10]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_mixture_reaches_its_weights_and_keeps_all(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else None, 1 + i % 7) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, weight long")
    mixed = mixture.mix_sources(docs, F.col("weight"), evenness=0.97, max_epochs=3.0)
    assert mixed.columns == ["doc_id", "source", "weight", "mixture"]
    assert mixed.select("doc_id").distinct().count() == 20_000
    totals = mixed.groupBy("source").agg(
        F.sum("weight").alias("tokens"), F.max("mixture.weight").alias("share"), F.max("mixture.epoch").alias("epoch")
    ).collect()
    every = sum(r.tokens for r in totals)
    assert all(abs(r.tokens / every - r.share) < 0.001 and r.epoch <= 2 for r in totals)
    assert max(r.epoch for r in totals) == 2


def test_mixture_of_nothing_and_of_one_source(spark):
    schema = "doc_id long, source string"
    assert mixture.mix_sources(spark.createDataFrame([], schema), F.lit(1)).count() == 0
    same = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], schema)
    assert mixture.mix_sources(same, F.lit(1)).count() == 3


def test_tool_calls(spark):
    # Invented calls: a chain, a circle, wrong arguments and a result that nobody asked for.
    calls = [(1, "a", 0, "t", '{"b":1.50,"a":{"d":[1, 2],"c":"x"}}', None), (1, "b", 2, "t", '{"b":"x"}', "a"),
             (1, "c", 4, "t", "[1]", "b"), (2, "x", 1, "u", "{}", "y"), (2, "y", 2, "t", '{"b":2,"z":1}', "x"),
             (None, "q", 1, "t", None, None)]
    results = [(1, "a", 1, "ok"), (1, "a", 3, "later"), (1, "lost", 3, "?"), (2, "y", 3, None)]
    schemas = {"t": {"b": tool_calls.Parameter("number"), "a": tool_calls.Parameter("object", required=False)}}
    results += [(1, "a", 1, "other"), (1, "a", 3, "later")]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        schemas,
    )
    rows = found.collect()
    repeated = sorted((r.call_id, r.turn, r.json) for r in rows if r.errors == ["repeated result"])
    assert repeated == [("a", 1, '{"id":"a","result":"other"}'), ("a", 3, '{"id":"a","result":"later"}')]
    got = {r.call_id: r for r in rows if r.errors != ["repeated result"]}
    assert len(got) + 2 == len(rows)
    assert got["a"].json == '{"arguments":{"a":{"c":"x","d":[1,2]},"b":1.5},"id":"a","name":"t","result":"ok"}'
    assert [got[c].depth for c in "abcxy"] == [0, 1, 2, None, None]
    assert got["a"].errors == [] and got["b"].errors == ["no result", "b is no number"]
    assert got["c"].errors == ["no result", "arguments are no JSON object"]
    assert got["y"].errors == ["circular calls", "unknown argument"] and got["lost"].errors == ["no call"]


def test_toxicity_on_held_out_texts(spark):
    dice = np.random.default_rng(5)
    syllables = ["an", "er", "the", "ing", "tion", "re", "st", "ou", "ha", "le", "mi"]
    word = lambda: "".join(dice.choice(syllables, dice.integers(1, 4)))
    insults = ["blockhead", "numbskull", "dimwit"]  # mild ones, made to stand for all

    def text(toxic: bool) -> str:
        words = [word() for _ in range(40)]
        return " ".join(words[:20] + [str(dice.choice(insults))] * toxic + words[20:])

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on(docs.where("doc_id < 600"), docs.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(9000, None, 0), (9001, "", 0), (9002, "what a b l o c k h e a d", 1), (9003, "x" * 100_000, 0)], docs.schema)
    scored = docs.where("doc_id >= 600").union(odd).select("toxic", toxicity.toxicity(F.col("text"), model).alias("score"))
    right = [(r.score >= 0.5) == bool(r.toxic) for r in scored.collect()]
    assert np.mean(right) > 0.97 and all(right[-4:])


def test_toxicity_of_split_insults_and_of_phrases():
    # Invented texts; mild insults stand for all. The phrase's words also stand in clean texts.
    dice = np.random.default_rng(6)
    plain = "river stone window garden paper morning table silver music winter bottle of and the a waste space".split()
    insults = ["blockhead", "numbskull", "waste of space"]

    def text(*inside: str) -> str:
        words = [str(w) for w in dice.choice(plain, 40)]
        return " ".join(words[:20] + list(inside) + words[20:]).replace("waste of space", "waste of space" if inside else "waste")

    texts = [text(insults[i % 3]) if i % 2 else text() for i in range(600)]
    model = toxicity.train(texts, [i % 2 for i in range(600)])
    score = lambda *inside: model.probability(model.margins([text(*inside) for _ in range(30)]))
    assert np.mean(score() < 0.5) > 0.9
    for insult in [*insults, "block head", "numb skull", "b l o c k h e a d.", "n  u  m  b  s  k  u  l  l"]:
        assert np.mean(score(insult) >= 0.5) > 0.9, insult
    assert (model.probability(model.margins(["what a waste", "the space of a garden", "", "?!"])) < 0.5).all()


def test_training_reads_repeated_sentences_once(spark):
    text = "First one here. " * 1000 + "Second\none! s c u m. First one here."
    rows = spark.createDataFrame([(text,), (None,)], "text string").select(toxicity.distinct_sentences(F.col("text")))
    assert [r[0] for r in rows.collect()] == ["First one here. Second\none! s c u m. First one here.", ""]


def test_windows_stay_within_sentences():
    own = toxicity.letters(["Go on. Now s c u m. End", "", "ab"])
    found = {own.window(*w) for w in zip(*toxicity.every_window(own)[:2])}
    word = lambda *parts: bytes([toxicity.BORDER]) + b"".join(bytes(ord(c) - 97 for c in p) + bytes([toxicity.BORDER]) for p in parts)
    apart = {word("go"), word("on"), word("now"), word("scum"), word("end"), word("ab")}
    assert found == apart | {word("go", "on"), word("now", "scum"), word("scum", "end"), word("now", "scum", "end")}
    assert own.texts.tolist() == [0, 0, 2]


def test_labels_of_one_class(spark):
    assert toxicity.train(["a b"], [0]).probability(0.0) < 0.5
    docs = spark.createDataFrame([(1, "some text"), (2, "more text")], "doc_id long, text string")
    label = lambda *rows: spark.createDataFrame(rows, "doc_id long, toxic int")
    assert toxicity.train_on(docs, label((1, 0), (2, None))).probability(0.0) < 0.5
    for labels in (label((1, 1), (2, 1)), label((1, None)), label((9, 0))):
        with pytest.raises(ValueError, match="labelled as clean"):
            toxicity.train_on(docs, labels)
    assert toxicity.train_on(docs.limit(0), label((1, 0))).probability(0.0) < 0.5


def test_text_without_spaces_weighs_by_its_letters(spark):
    texts = ["one two  three", "漢字を書く", "漢字 and words", "ภาษาไทย", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(mixture.word_count(F.col("text"))).collect()] == [3, 5, 4, 7, 1, 1]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert mixture.mix_sources(docs, mixture.word_count(F.col("text"))).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, vector array<float>, label int")
    assert lattice.similar_vectors(vectors).collect() == []
    assert metric_tree.top_inner_products(vectors, F.col("vec_id") % 2 == 0, k=3).collect() == []


def test_token_budget_of_no_texts(spark, vocabulary):
    rows = spark.createDataFrame([], "text string").repartition(2)
    assert rows.select(token_counts.token_budget(F.col("text"), vocabulary, 9)).collect() == []
    counts = token_counts.prefix_counts(vocabulary).fit(pa.array([""]), 9)
    assert [c.tolist() for c in counts] == [[0], [0]]
