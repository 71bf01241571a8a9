"""Near duplicates against all-pairs comparison on rows made up for the test."""

import itertools
import random
import re

import pytest

from docintake.llm.near_duplicates import _links, drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size):
    sets = [(i, shingles(t, size)) for i, t in rows]
    label = {i: i for i, _ in sets}
    changed = True
    pairs = [(a, b) for a, x in sets for b, y in sets
             if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y)]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(s), label[i], label[i] == i) for i, s in sets}


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 5))) for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "one two", "One  two", "Ä ä", "ä ä", "x " * 9000]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 4, 5, 6, 7, 9, 12, 20, 40, 90, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 12))):
                k = rng.randrange(len(copy))
                copy[k:k + 1] = rng.choice([[], [rng.choice(vocabulary)], [copy[k], rng.choice(vocabulary)]])
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,block", [(2, 2_000_000), (5, 2_000_000), (2, 150)])
def test_components_match_all_pairs(spark, size, block):
    rows = made_up_rows(size + block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, size, 80, block).collect()}
    assert got == brute_force(rows, size)


def test_large_group_of_changed_copies(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(300):
        copy = list(base)
        for k in rng.sample(range(120), rng.randint(0, 12)):
            copy[k] = f"n{rng.randrange(10**9)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows, 2)
    for block in (2_000_000, 4_000):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 2, 80, block).collect()}
        assert got == expected


def test_member_tied_to_another_still_meets_those_that_do_not_ask(spark):
    # The first text is like the second and the second like the third, which is tied to a pivot in another block.
    chain = [" ".join(f"m{i}" if i < edits else f"w{i}" for i in range(120)) for edits in (0, 8, 16)]
    members, texts = [], []
    for pivot, order in enumerate(itertools.permutations(range(3)), 1000):  # rows may come in any order
        for place, i in enumerate(order):
            node = 10 * pivot + place
            members.append((pivot, 0, node, 1, i < 2, i == 2))
            texts.append((node, chain[i]))
    links = _links(spark.createDataFrame(members, "pivot long, block int, node long, asking int, asks boolean, tied boolean"),
                   spark.createDataFrame(texts, "node long, text string"), 2, 80)
    found = {frozenset((r.a, r.b)) for r in links.collect()}
    for pivot, order in enumerate(itertools.permutations(range(3)), 1000):
        assert frozenset((10 * pivot + order.index(1), 10 * pivot + order.index(2))) in found


def test_missing_ids_repeated_rows_and_extra_columns(spark):
    rows = [(1, "a b c", 7), (1, "a b c", 7), (None, "a b c", 1), (None, "q r", 1), (2, "A b\tc", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    got = sorted(map(tuple, near_duplicates(docs, 2).collect()), key=repr)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 1, None, True),
                          (2, 2, 1, False)], key=repr)


def test_texts_that_share_an_id_are_told_apart(spark):
    text, other = "one two three four five six seven", "nothing like the first text at all here"
    rows = [(3, text), (5, text), (5, other), (7, other + " now"), (8, None), (8, None), (None, text), (None, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 2).collect()}
    assert got == {(3, 6, 3, True), (5, 6, 3, False), (5, 7, 5, True), (7, 8, 5, False), (8, 0, 8, True),
                   (None, 6, 3, False), (None, 2, None, True)}
    left = drop_near_duplicates(docs, 2).collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [(3, text), (5, other), (8, None), (8, None), (None, "x y z")]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
