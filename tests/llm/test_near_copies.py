"""Near copies against all pairs, on groups that no single document links."""

from __future__ import annotations

import random

import numpy as np


def test_variants_of_one_text_match_all_pairs(spark):
    from tabsight.llm.ngram_join import link_documents
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for length, changes, n in ((90, 1, 60), (60, 1, 40), (270, 3, 60)):
        base = draw.choices(words, k=length)
        for _ in range(n):
            text = list(base)
            for at in draw.sample(range(length), changes):
                text[at] = draw.choice(words)
            texts.append(" ".join(text))
    # Documents that share only a long passage.
    passage = draw.choices(words, k=55)
    texts += [" ".join(passage + draw.choices(words, k=20)) for _ in range(60)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 20 < len(set(root)) < len(root) - 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in link_documents(docs).collect()} == dict(enumerate(root))


def test_search_finds_the_sets_that_share_enough():
    from tabsight.llm.ngram_join import divide_skip
    draw = np.random.default_rng(4)
    for size in (1, 2, 7, 90, 1500):
        query = np.sort(draw.choice(10 * size, size, replace=False))
        sets = []
        for _ in range(60):
            kept = draw.choice(query, max(int(size * draw.uniform(0.7, 1)), 1), replace=False)
            sets.append(np.union1d(kept, draw.integers(0, 10 * size, int(size * draw.uniform(0, 0.2)))))
        sets += [query, np.array([10 * size])]
        want = [100 * len(np.intersect1d(query, s)) >= 80 * len(np.union1d(query, s)) for s in sets]
        assert divide_skip(query, sets).tolist() == want


def test_a_passage_in_many_documents_makes_no_long_lists(spark):
    """400 sets of 200 grams: each shares eight with all others and four with
    one other.  Sets that link share more than ten."""
    from tabsight.llm.ngram_join import without_longest
    rows = [(gram, node, 200, place, node) for node in range(400)
            for place, gram in enumerate([*range(8), *range(1000 + node // 2, 5000, 1000)])]
    lists = spark.createDataFrame(rows, "gram long, node long, size long, place int, root long")
    short = {r.gram: r["count"] for r in without_longest(lists).groupBy("gram").count().collect()}
    assert short == {1000 * k + pair: 2 for k in range(1, 5) for pair in range(200)}


def test_linked_sets_share_enough_lists(spark):
    from tabsight.llm.ngram_join import least_shared, unlisted
    draw = np.random.default_rng(5)
    rows = []
    for _ in range(3000):
        one = draw.choice(2000, draw.integers(1, 400), replace=False)
        kept = draw.permutation(one)[:max(round(len(one) * draw.uniform(0.8, 1)), 1)]
        other = np.union1d(kept, draw.integers(0, 2000, draw.integers(0, len(one) // 5 + 1)))
        one = np.sort(one)
        if 100 * len(np.intersect1d(one, other)) >= 80 * len(np.union1d(one, other)):
            lists = [s[:len(s) - unlisted(len(s))] for s in (one, other)]
            rows.append((len(one), len(other), len(np.intersect1d(*lists))))
    assert len(rows) > 1000
    pairs = spark.createDataFrame([tuple(map(int, r)) for r in rows], "one long, other long, shared long")
    assert pairs.filter(f"shared < {least_shared('one', 'other')}").count() == 0


def test_only_picked_texts_are_read_again_and_none_is_shuffled(spark):
    from tabsight.llm.ngram_join import CELL_BITS, ordered_sets, picked_places
    docs = spark.createDataFrame([(i, f"one two three four five {i % 50}") for i in range(100)],
                                 "id long, text string").coalesce(1)
    ranks = np.zeros(1 << CELL_BITS, np.uint8)
    picked = picked_places(docs.filter("id % 10 = 0").select("id"))
    sets = ordered_sets(docs, 5, ranks, picked=picked)
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()
    # 0 to 40 are picked, and 50 to 90, which are copies of them.
    assert [r["size"] for r in sets.collect()] == [2] * 5
