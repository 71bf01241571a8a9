"""Line removal, quality rules and perplexity on rows made up for the test."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from docintake.llm import quality_rules, site_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_site_lines_match_direct_count(spark):
    rng = random.Random(1)
    common = ["Menu", " Home ", "© all rights"]
    rows = []
    for i in range(120):
        site = rng.choice(["a", "a", "a", "b", None])
        lines = [f"line {rng.randrange(60)}" for _ in range(rng.randint(0, 6))] + ["", f"own {i}"]
        lines += [c for c in common if rng.random() < 0.4]
        rng.shuffle(lines)
        rows.append((i, rng.choice(["\n".join(lines)] * 9 + [None]), site, i))
    rows += [(1000, "only\nonly", "tiny", 0), (1000, "only\nonly", "tiny", 0), (None, "", "tiny", 0)]
    pages, carried = Counter(r[2] for r in rows), Counter()
    for _, text, site, _ in rows:
        carried.update({(site, line.strip(" \t\r")) for line in (text or "").split("\n")})
    def goes(site, line):
        n = carried[site, line.strip(" \t\r")]
        return line.strip(" \t\r") != "" and n >= 5 and n > 0.1 * pages[site]
    want = sorted((i, None if t is None else "\n".join(x for x in t.split("\n") if not goes(s, x)), s, k,
                   0 if t is None else sum(goes(s, x) for x in t.split("\n"))) for i, t, s, k in rows if i is not None)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines int")
    got = site_lines.drop_site_lines(docs)
    assert got.columns == ["doc_id", "text", "source", "lines", "dropped_lines"]
    assert sorted((tuple(r) for r in got.where("doc_id is not null").collect()), key=repr) == sorted(want, key=repr)
    assert any(w[-1] for w in want)
    assert site_lines.drop_site_lines(docs.limit(0)).collect() == []


def test_copied_pages_keep_their_lines(spark):
    story = "\n".join(f"Sentence {i} of a story" for i in range(10))
    texts = [f"Menu\nown {i}\nalso own {i}" for i in range(40)] + [story] * 30  # made-up pages
    texts += [story.replace("Sentence 3 ", f"Phrase {i} ") for i in range(30)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in site_lines.drop_site_lines(docs).collect()}
    assert got == {i: (t.removeprefix("Menu\n"), int(i < 40)) for i, t in enumerate(texts)}


def test_exact_copies_count_as_one_page(spark):
    texts = ["Shared line\nfirst end\nits own"] * 30 + ["Shared line\nsecond end\nalso own"] + [f"own {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert site_lines.drop_site_lines(docs).where("dropped_lines > 0").count() == 0


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def texts(rng):
    found = [None, "", " \x0b\x0c\r\n", "one", "a a a", "a a a a", "x y  ", "é\n é\né", "b " * 5000]
    for _ in range(60):
        words = rng.choices(["a", "b", "c", "Dé", "e&", "#f", "<g>", "LOUD!!"], k=rng.randint(1, 200))
        found.append("".join(w + rng.choice([" ", "\n", "\t ", "  "]) for w in words))
    return found


def test_measures_match_direct_count(spark):
    rows = list(enumerate(texts(random.Random(2))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: tuple(r[n] for n in names) for r in quality_rules.measure(docs, *names).collect()}
    assert got == {i: measures(t) for i, t in rows}


def test_order_of_rules_never_changes_the_verdict(spark):
    docs = spark.createDataFrame(list(enumerate(texts(random.Random(3)))), "doc_id long, text string")
    first, second = list(quality_rules.RULES), list(quality_rules.RULES)[::-1]
    found = quality_rules.measure(docs, *[m for m in quality_rules.MEASURES if m.startswith(("n_", "word_"))]).select(*[(F.expr(quality_rules.cascade(o)).isNull()).alias(n) for o, n in ((first, "a"), (second, "b"))])
    found = found.collect()
    assert all(r.a == r.b for r in found)
    assert [r.rejected_by is None for r in quality_rules.apply_rules(docs).collect()] == [r.a for r in found]
