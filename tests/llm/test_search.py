"""Ranked search against scoring every pair of an item and a document.  The texts are made up for the test."""

import math
import random
import re
from collections import Counter

from inspectra.llm import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = set()
    for item in {i for i, _ in items}:
        words, scores = {w for i, t in items if i == item for w in terms(t)}, []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                for w in words if w in c), doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score}
    return found


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    draw = random.Random(2)
    word = lambda: draw.choice(["Stone", "river", "ÉLAN", "größe", "x9", "a_b", "日本"]) + str(draw.choice(["", "", 1, 2, 3, 4]))
    text = lambda n: " ".join(word() for _ in range(draw.randint(1, n)))
    docs = [(i, text(60)) for i in range(600)] + [(900, None), (901, ""), (902, "..."), (903, "river " * 50_000)]
    docs += [(1000 + i, docs[i][1]) for i in range(40)]  # equal scores
    items = [(i, text(12)) for i in range(30)] + [(40, None), (41, "nothing-like-it"), (5, "river"), (6, "stone"), (6, "stone")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    want = ranked(docs, items, 7)
    assert {tuple(r) for r in search.rank_documents(frame, queries, k=7).collect()} == want
    # The same in several blocks of items and several hierarchies of documents per task.
    monkeypatch.setattr(search, "MAX_COUNTS", 500)
    assert {tuple(r) for r in search.rank_documents(frame, queries, k=7, block_chars=400).collect()} == want
    assert search.rank_documents(frame.limit(0), queries).count() == 0 == search.rank_documents(frame, queries.limit(0)).count()
