"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from docintake.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def scored(docs, items, most):
    held = [(d, Counter(WORD.findall((t or "").translate(LOWER)))) for d, t in docs if d is not None]
    n_docs, n_words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    for number, (_, text) in enumerate(items):
        asked = Counter(WORD.findall((text or "").translate(LOWER)))
        scores = []
        for doc, words in held:
            length = 25 + 75 * sum(words.values()) * n_docs // max(1, n_words)
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * words[w] // (1000 * words[w] + 8 * length)) for w, k in asked.items() if w in words)
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:most], 1):
            yield items[number][0], rank, doc, -score


@pytest.mark.parametrize(("segment", "few"), [(1_000_000, 512), (700, 0), (700, 40)])
def test_same_as_scoring_all_documents(spark, monkeypatch, segment, few):
    monkeypatch.setattr(lexical_search.build_index, "__defaults__", (segment,))
    monkeypatch.setattr(lexical_search, "FEW_POSTINGS", few)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 9)  # several passes
    rng = random.Random(few + segment)
    words = ["The", "the", "à", "été", "x1", "Zz", *[f"w{i}" for i in range(40)]]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(most):
        return "".join(w + rng.choice([" ", "-", "\n", ". ", " "]) for w in rng.choices(words, weights, k=rng.randint(0, most)))

    docs = [(i, text(60)) for i in range(400)]
    docs += [(1000 + i, "w7 w8 w9") for i in range(30)] + [(2000, None), (2001, ""), (2002, "..."), (None, "w7"), (2003, "w1 " * 5000)]
    items = [(i, text(12)) for i in range(20)] + [(50, "w7 w8 w8"), (51, None), (52, "unheard"), (53, "!")]
    got = lexical_search.lexical_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), 7)
    assert sorted(map(tuple, got.collect())) == sorted(scored(docs, items, 7))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.lexical_search(docs.limit(0), items).collect() == []
    assert lexical_search.lexical_search(docs, items.limit(0)).collect() == []
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical_search.lexical_search(docs, items).collect()] == [(1, 1, 1)]
