"""Operators that compare or place many rows. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each
from tillcast.llm.components import connected_components
from tillcast.llm.embedding_duplicates import STEPS, nearest_point, near_vectors
from tillcast.llm.near_duplicates import SKETCH_BITS, near_duplicates
from tillcast.llm.quality import judge_quality, site_rates, train_classifier
from tillcast.llm.sharding import assign_shards, lookup_table
from tillcast.llm.shingles import shingle_set
from tillcast.llm.url_rules import judge_urls, page_aliases


def _components(nodes, edges):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(9, k) for k in range(200, 700)] + [(5, 5), (None, 1), (1000, 999), (999, 1000)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    real = [e for e in edges if None not in e and e[0] != e[1]]
    assert got == _components({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    words = random.Random(size)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts = [None, "", " \n", "One", "one", "one two", "x" * 9000, "long " * 20_000]
    for _ in range(12):
        base = words.choices(vocabulary, k=words.randint(20, 200))
        for _ in range(words.choice([1, 5, 40])):
            copy = list(base)
            for _ in range(words.randint(0, len(base) // 12)):
                copy[words.randrange(len(copy))] = words.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += texts[10:20]
    words.shuffle(texts)

    def shingles(text):
        run = (text or "").lower().split()
        return {tuple(run[k : k + size]) for k in range(max(1, len(run) - size + 1))} if run else set()

    sets = [shingles(t) for t in texts]
    edges = [
        (a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = _components(range(len(sets)), edges)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, key string, id int").repartition(5)
    got = near_duplicates(docs, shingle_words=size).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)


def test_short_texts_at_the_limit_are_found(spark):
    """Pairs that share 8 of 10 words."""
    docs = []
    for k in range(4000):
        same = [f"w{k}x{i}" for i in range(8)]
        docs += [(2 * k, " ".join([*same, f"a{k}"])), (2 * k + 1, " ".join([*same, f"b{k}"]))]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=1)
    assert found.where("not kept").count() >= 3998  # the bands miss 6 in 100,000


def test_links_behind_a_misleading_sketch_are_found(spark):
    """Groups of four texts with equal sketches, of which some pairs are similar enough and others are not."""
    docs = []
    for k in range(10):
        smallest, same, unseen, i = {}, [], [], 0
        while len(unseen) < 160:
            i += 1
            word = f"w{k}x{i}"
            value = int(shingle_set(word, 1)[0])
            place = value // (2**64 // SKETCH_BITS)
            if len(same) < 500:
                same.append(word)
                smallest[place] = min(value, smallest.get(place, value))
            elif value > smallest.get(place, value):
                unseen.append(word)
        one, other = unseen[:80], unseen[80:]
        docs += [(4 * k + n, " ".join(same + extra)) for n, extra in enumerate((one, other, one[:50], other[:50]))]
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k // 4 * 4 for k in range(40)}


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (7, None)], "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got if r.doc_id) == {(3, 3, True): 2, (7, 7, True): 1}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_stages_judge_rows_with_odd_ids_by_their_own_texts(spark, scratch_dir):
    leak, copy = (" ".join(f"{c}{k}" for k in range(30)) for c in "lc")
    rows = [(1, copy), (2, copy), (2, "a clean text"), (None, copy), (4, "twice the same"), (4, "twice the same"), (5, leak), (5, "another clean text"), (None, leak + " end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    single = keep_one_of_each(spark, docs, scratch_dir)
    assert Counter(map(tuple, single.collect())) == Counter([(1, copy), (2, "a clean text"), (4, "twice the same"), (5, leak), (5, "another clean text"), (None, None)])
    clean = drop_benchmark_leaks(spark, docs, scratch_dir)
    assert Counter(map(tuple, clean.collect())) == Counter(r for r in rows if leak not in (r[1] or ""))


def test_nearest_lattice_points():
    points = np.random.default_rng(1).normal(size=(500, 8)) * 3
    nearest = nearest_point(points)
    distance = ((points - nearest) ** 2).sum(1)
    assert len(STEPS) == 240 and np.allclose((STEPS**2).sum(1), 2)
    assert distance.max() <= 1 + 1e-9  # the covering radius of E8
    for step in STEPS:
        assert (((points - nearest - step) ** 2).sum(1) >= distance - 1e-9).all()


def test_near_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = []
    for _ in range(40):
        centre = random_.normal(size=32)
        vectors += [centre * random_.uniform(0.1, 9) + random_.normal(size=32) * 0.02 for _ in range(random_.integers(1, 30))]
    vectors += vectors[:15]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 32, "x"), (902, [float("nan")] * 32, "x"), (903, [1.0, None], "x"), (904, [], "x"), (905, [float("inf")] * 32, "x"), (906, [1.0], "x")]
    got = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, key string")).collect()
    expected = _components(range(len(vectors)), list(zip(*np.nonzero(near), strict=True)))
    assert {r.vec_id: r.component_id for r in got} == expected | {k: k for k, *_ in odd}
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(near.sum(1).tolist())) | {k: 0 for k, *_ in odd}


def test_most_vectors_at_the_limit_are_found(spark):
    """Recall for pairs just above a cosine of 0.95, against the planted pairs."""
    random_ = np.random.default_rng(3)
    first = random_.normal(size=(1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    away = random_.normal(size=first.shape)
    away -= (away * first).sum(1, keepdims=True) * first
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    second = 0.951 * first + np.sqrt(1 - 0.951**2) * away
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate((first, second)))]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("n_links = 1").count()
    assert found >= 0.98 * len(rows)


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(7)]
    table = lookup_table(names, 10_007)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = lookup_table(names[:-1], 10_007)
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != 6) < 0.1 * len(table)
    rows = spark.range(5000).withColumns({"shard": F.lit("old"), "text": F.lit("t")}).union(spark.createDataFrame([(None, "old", "t"), (1, "old", "t")], "id long, shard string, text string"))
    placed = assign_shards(rows, ["id"], names)
    assert placed.columns == ["id", "text", "slot", "shard"] and placed.count() == 5002
    assert placed.where("id = 1").select("shard").distinct().count() == 1
    assert placed.groupBy("shard").count().agg(F.min("count")).first()[0] > 500
    with pytest.raises(ValueError):
        lookup_table([])


RULES = (("block", "bad.com/"), ("allow", "bad.com/ok/"), ("allow", "good.com/"))


def test_url_rules_and_aliases(spark):
    pages = [
        (1, "https://www.BAD.com/x?u=1", None), (2, "http://bad.com/ok/a#t", ""), (3, "http://verybad.com/", "<p>"), (4, None, None), (5, "bad.com/x", None),
        (6, "https://a.org/1", '<link rel="canonical" href="https://bad.com/1">'),
        (7, "https://b.org/1", "<meta http-equiv=refresh content='0; url=https://a.org/1'>"),
        (8, "https://c.org/1", '<link href="https://good.com/1" rel=canonical>'), (9, "https://d.org/p/", '<link rel=canonical href="../q">'),
        (10, "http://d.org/q#x", '<link rel="canonical" href="https://c.org/1"><link rel=canonical href=https://bad.com/2>'), (11, "http://bad.com", None),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, page_aliases(pages)).collect()}
    assert got[1] == ("www.bad.com", "/x", "bad.com/", "block") and got[2] == ("bad.com", "/ok/a", "bad.com/ok/", "allow")
    assert got[3][2:] == (None, "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == got[7][2:] == (None, "block")  # an alias of a blocked page, and an alias of that alias
    assert {got[k][3] for k in (8, 9, 10)} == {"allow"}  # joined with an allowed page, which goes before the blocked one
    assert got[11] == ("bad.com", "", None, "allow")
    assert judge_urls(pages.limit(0), RULES).count() == 0 and judge_urls(pages, ()).where("verdict = 'block'").isEmpty()


def test_quality_on_held_out_documents(spark):
    words = random.Random(7)
    plain = [f"word{k}" for k in range(300)]
    rows, marks = [], []
    for k in range(1200):
        text, good, toxic = words.choices(plain, k=words.randint(20, 80)), 1, 0
        if k % 5 == 0:
            text, good = [w.upper() + "!!" for w in text], 0
        elif k % 5 == 1:
            text[3], toxic = words.choice(["rotten", "vile"]), 1
        rows.append((k, " ".join(text), "big" if k % 3 else f"s{k % 50}", "x"))
        marks.append((k, good, toxic))
    docs = spark.createDataFrame([*rows, (5000, None, None, "x"), (5001, "", "big", None)], "doc_id long, text string, source string, quality string")
    labels = spark.createDataFrame(marks[:700], "doc_id long, quality int, toxic int")
    model = train_classifier(docs, labels, "doc_id", "text", (("quality", 1), ("toxic", 0)))
    judged = judge_quality(docs, model, site_cols=("source",))
    got = {r.doc_id: r.accepted for r in judged.collect()}
    assert len(got) == 1202 and None not in got.values()
    held_out = [got[k] == (g == 1 and t == 0) for k, g, t in marks[700:]]
    assert np.mean(held_out) >= 0.97
    nothing = train_classifier(docs, labels.limit(0), "doc_id", "text", (("quality", 1),))
    assert judge_quality(docs, nothing, site_cols=("source",)).where("not accepted").isEmpty()
    assert judge_quality(docs.limit(0), model, site_cols=("source",)).count() == 0


def test_sparse_sites_shrink_towards_the_level_above(spark):
    counts = [("a", "x", 1000, 900.0), ("a", "y", 1000, 700.0), ("a", "z", 1, 0.0), ("b", "x", 1000, 200.0), ("c", "x", 2, 2.0)]
    got = {(r.h, r.p): r.site_rate for r in site_rates(spark.createDataFrame(counts, "h string, p string, n long, good double"), ["h", "p"]).collect()}
    overall = sum(c[3] for c in counts) / sum(c[2] for c in counts)
    assert abs(got["a", "x"] - 0.9) < 0.02 and abs(got["b", "x"] - 0.2) < 0.02
    assert 0.3 < got["a", "z"] < 0.8  # one bad document says little
    assert overall < got["c", "x"] < 1
    assert got["a", "x"] > got["a", "y"]


def test_url_verdicts_equal_a_walk_from_alias_to_alias(spark):
    """Made-up addresses and redirects; verdicts are found again page by page with plain string functions."""
    draw = random.Random(2)
    urls = [f"https://{h}/{p}/{k}" for k, (h, p) in enumerate(itertools.product(("a.org", "b.net", "x.example.net", "example.com", "w.example.com", "c.io"), ("en", "de", "fr", "x")))]
    aliases = [tuple(draw.sample(urls, 2)) for _ in range(14)]
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

    def own(url):
        host, _, path = url.partition("://")[2].partition("/")
        fits = [(len(r), v) for v, r in rules if f".{host}".endswith("." + r.partition("/")[0]) and f"/{path}".startswith("/" + r.partition("/")[2])]
        return max(fits)[1] if fits else None

    def verdict(url):
        seen, todo = {url}, [url]
        while todo:
            at = todo.pop()
            near = {b if a == at else a for a, b in aliases if at in (a, b)} - seen
            seen |= near
            todo += near
        found = {own(u) for u in seen}
        return own(url) or ("block" if "block" in found and "allow" not in found else "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules, spark.createDataFrame(aliases, "url string, alias string")).collect()}
    assert got == {k: verdict(u) for k, u in enumerate(urls)}
    assert any(own(u) is None and verdict(u) == "block" for u in urls)


def test_lookup_table_equals_turns_through_whole_preference_lists(spark):
    names, size = [f"shard-{k}" for k in range(7)], 101
    wishes = []
    for name in names:
        digest = hashlib.sha256(name.encode()).digest()
        start, step = int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        wishes.append([(start + k * step) % size for k in range(size)])
    owner = {}
    for turn in range(size):
        owner[next(slot for slot in wishes[turn % 7] if slot not in owner)] = turn % 7
    assert lookup_table(names, size) == [owner[slot] for slot in range(size)]
    assert assign_shards(spark.createDataFrame([], "id long"), ["id"], names, size).isEmpty()
