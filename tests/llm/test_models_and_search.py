"""Language model, page text and language, and vector search on rows made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docintake.llm import language_model, page_language, vector_search
from docintake.llm.main_text import extract_main_text, main_text
from docintake.llm.tasks import hashed_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_scores_follow_counts_and_beat_them_on_unseen_texts(spark):
    rng = random.Random(1)
    pairs = [("red", "fox"), ("blue", "sky"), ("old", "man"), ("new", "day")]  # the second word follows from the first
    def text():
        return " ".join(w for _ in range(30) for w in rng.choice(pairs))
    seen = [(i, text(), i) for i in range(300)] + [(300, None, 0), (301, " ", 0), (302, "Red fOX unseen", 0)]
    new = [(i, text(), i) for i in range(400, 440)] + [(440, "never met before", 0), (441, None, 0), (None, "red", 0)]
    training = spark.createDataFrame(seen, "doc_id long, text string, score int")
    docs = spark.createDataFrame(new, "doc_id long, text string, score int")
    got = {r.doc_id: r for r in language_model.score_texts(training, docs).collect()}
    tokens = lambda t: WORD.findall((t or "").lower()) + ["<end>"]
    counts = Counter(w for _, t, _ in seen for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, t, _ in new:
        r, words = got[i], tokens(t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    assert sum(got[i].score for i in range(400, 440)) > 0.75 * sum(got[i].base_score for i in range(400, 440))
    empty = language_model.score_texts(training.limit(0), docs).collect()
    assert len(empty) == len(new) and all(r.n_known == 0 and r.base_score == 0 for r in empty)


def test_rare_triples_take_part_in_learning():
    rng = np.random.default_rng(0)
    model = {"last": rng.normal(0, 0.05, (4, 2)), "earlier": rng.normal(0, 0.05, (4, 2)),
             "word": rng.normal(0, 0.05, (3, 2)), "bias": np.zeros(3)}
    code, n = np.array([0, (1 * 4 + 1) * 4 + 1]), np.array([1e8, 1.0])  # the second one occurs once in 100 million
    learnt = language_model._contrast(code, n, model, np.array([0.5, 0.3, 0.2]), rng)
    old = model["last"].astype(np.float32)
    assert (learnt["last"][:2] != old[:2]).all() and (learnt["last"][2:] == old[2:]).all()


def test_probabilities_of_next_words_add_up_to_one():
    rng = np.random.default_rng(0)
    model = {"last": rng.normal(size=(6, 4)), "earlier": rng.normal(size=(6, 4)), "word": rng.normal(size=(5, 4)),
             "bias": rng.normal(size=5)}
    sums = language_model._normalisers(model)
    scores = (model["last"][2] + model["earlier"][3]) @ model["word"].T + model["bias"]
    assert np.isclose(np.exp(scores - sums[2, 3]).sum(), 1, atol=1e-5)


BODY = ["A title", "First paragraph with enough words to be read as text & more.", "Short.", "Last one, <also> text."]


def test_main_text_of_pages_with_and_without_article():
    inner = ("<h1>A title</h1><p>First paragraph <b>with</b>\n enough words to be read as text &amp; more.<p>Short.</p>"
             "<div class='share-buttons'>Share this</div><p>Last one, &lt;also&gt;&nbsp;text.</p>")
    frame = ("<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>if (a<b) '</p>'</script></head><body "
             "class='has-sidebar'><header>Site name</header><nav><ul><li><a href='/x'>Menu entry</a></li></ul></nav>"
             "<div id='cookie-notice'>We use cookies on this site and like to tell you at length.</div>{}"
             "<section id='comments'><p>A reader wrote a very long comment here about everything.</p></section>"
             "<form><p>Your mail</p><input></form><footer>Imprint</footer>")
    want = "\n\n".join(BODY)
    assert main_text(frame.replace("{}", f"<article>{inner}</article>")) == want
    assert main_text(frame.replace("{}", f"<div class='post'>{inner.replace(' class=', ' data-x= class=')}</div>")).startswith(BODY[0])
    assert main_text("<article><p>Unclosed <i>text") == "Unclosed text"
    assert [main_text(x) for x in (None, "", "<nav>Menu</nav>", "<", "<!-- open")] == ["", "", "", "<", ""]


def test_ordinary_layouts_keep_the_whole_text():
    # Made-up pages.
    text = [f"Paragraph {i} is long enough to be read as running text by anyone who looks at it." for i in range(18)]
    body = [f"<p>{t}</p>" for t in text]
    menu = "<nav><ul><li><a href='/'>Home</a></li></ul></nav><header><h1>Site</h1></header>"
    end = "<div class='post-comments'><article class='comment'><p>I have read all of it and agree.</p></article></div><footer>2024</footer>"
    want = "\n\n".join(text)
    article = f"<article>{''.join(body)}</article>"
    plain = f"<div class='post'>{''.join(body)}</div>"
    for inner in (article, plain, f"<main>{article}<section class='related-posts'><a href='/a'>More of it</a></section></main>"):
        for wrapper in ("<div id='content-sidebar-wrap'>{}</div>", "<div class='has-sidebar'>{}</div>", "<form id='page'>{}</form>"):
            assert main_text(f"<body>{menu}{wrapper.format(inner)}{end}") == want
    assert main_text(f"{menu}<article>{body[0]}<p>A <span class='search-term'>found</span> word</p></article>{end}") == (
        f"{text[0]}\n\nA found word")
    named = f"<article>{''.join(body[:4])}<section id='related-work'><h2 id='comments'>Before</h2>{''.join(body[4:8])}</section></article>"
    assert main_text(menu + named + end) == "\n\n".join([*text[:4], "Before", *text[4:8]])
    linked = plain.replace(body[5], f"<p><a href='/x'>{text[5]}</a></p>")
    assert main_text(menu + linked + end) == want
    for aside in ("<aside>Aside</aside>", "<div class='related'><a href='/'>Other</a></div>", "<div class='newsletter-box'>Mail us</div>"):
        for at in (6, 12):
            cut = f"<div>{''.join(body[:at])}{aside}{''.join(body[at:])}</div>"
            assert main_text(menu + cut + end) == want
            assert main_text(f"{menu}<article>{cut}</article>{end}") == want


def test_page_rows_pass_with_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>One</p>", "x"), (1, "<p>One</p>", "x"), (None, None, None)],
                                  "page_id long, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "text"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, "One"), (1, "One"), (None, "")], key=repr)


def test_page_languages_use_site_when_text_is_missing(spark):
    rng = random.Random(2)
    words = {"en": ["the", "house", "with", "water", "thing"], "de": ["das", "haus", "über", "wasser", "schön"]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=40))
    known = spark.createDataFrame([(i, lang, text(lang)) for i, lang in enumerate(["en", "de"] * 40)],
                                  "doc_id long, lang string, text string")
    rows = [(i, f"http://www.{lang}site.example/{i}", f"<html lang='{lang}'><p>{text(lang)}</p>")
            for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, "http://www.desite.example/", "<p></p>"), (101, None, None), (102, "no address", f"<p>{text('de')}</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in page_language.page_languages(pages, known).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang == ["en", "de"][i % 2] for i in range(60))
    assert got[100].lang == "de" and got[100].text_lang is None and got[101].lang and got[102].lang == "de"
    assert all(r.lang is None for r in page_language.page_languages(pages, known.limit(0)).collect())
    assert page_language.page_languages(pages.limit(0), known).collect() == []


def test_sixty_languages_and_a_rare_one(spark):
    rng = random.Random(9)
    # Made-up languages, each with its own words; the last has few texts and the first a thousand times as many.
    words = {f"l{i:02d}": ["".join(rng.choices("abcdefghijklmnoprstuv", k=rng.randint(2, 6))) for _ in range(40)] for i in range(60)}
    text = lambda lang: " ".join(rng.choices(words[lang], k=60))
    known = [(lang, text(lang)) for lang in words for _ in range(3 if lang == "l59" else 12)] + [("l00", text("l00"))] * 3000
    known = spark.createDataFrame([(i, *r) for i, r in enumerate(known)], "doc_id long, lang string, text string")
    rows = [(i, f"http://site{i}.example/", f"<p>{text(lang)}</p>", lang) for i, lang in enumerate([*words, "l59", "l59"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, lang string")
    got = {r.page_id: r.text_lang for r in page_language.page_languages(pages, known, known_texts=10).collect()}
    assert [got[i] for i in range(len(rows))] == [r[3] for r in rows]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    v = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    v[100:160] = v[100]  # ties
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] + [1.0] * 15), (5150, [None] + [1.0] * 15), (5200, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_vectors(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    units = v / np.linalg.norm(v, axis=1)[:, None]
    assert set(got) == set(range(0, 3000, 50))
    hits = 0
    for q, found in got.items():
        scores = units @ units[q]
        scores[q] = -9
        best = np.lexsort((np.arange(3000), -np.round(scores, 12)))[:5].tolist()
        hits += len({i for i, _ in found} & set(best))
        assert all(math.isclose(s, scores[i], abs_tol=1e-12) for i, s in found)
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[100]] == [101, 102, 103, 104, 105]
    few = df.where("vec_id < 3")
    assert [(r.query_id, r.rank) for r in vector_search.nearest_vectors(few, few.where("vec_id = 0")).collect()] == [(0, 1), (0, 2)]
    assert vector_search.nearest_vectors(df.limit(0), df).collect() == []


def test_lists_within_a_ratio_are_found_by_the_graph():
    rng = np.random.default_rng(7)
    for spread, share in ((0.15, 0.1), (5.0, 1.0)):  # clear clusters, and none
        centres = rng.normal(size=(40, 24))
        v = vector_search._units(centres[rng.integers(0, 40, 6000)] + spread * rng.normal(size=(6000, 24)))
        centroids = vector_search.fit_centroids(v, 300)
        graph = vector_search.neighbour_graph(centroids)
        distances = vector_search._distances(v[:200] @ centroids.T)
        near = distances <= 1.15 * distances.min(1, keepdims=True)
        for most in (300, 5):
            want = set(zip(*np.nonzero(near & (distances.argsort(1).argsort(1) < most))))
            row, place = vector_search.walk_within(v[:200], centroids, graph, 1.15, most)
            got = set(zip(row.tolist(), place.tolist()))
            assert len(got) == len(row) <= share * 200 * 300 and np.bincount(row).max() <= most
            assert len(got & want) >= 0.9 * len(want), (spread, most, len(got & want), len(want))


def test_neighbours_are_found_among_many_vectors_without_clusters(spark, tmp_path):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(25_000, 64))
    pq.write_table(pa.table({"vec_id": np.arange(len(v)), "embedding": v.tolist()}), tmp_path / "vectors.parquet")
    df = spark.read.parquet(str(tmp_path / "vectors.parquet"))
    found = vector_search.nearest_vectors(df, df.where("vec_id % 100 = 0")).toPandas()
    units = v / np.linalg.norm(v, axis=1)[:, None]
    hits = 0
    for q, got in found.groupby("query_id"):
        scores = units @ units[q]
        scores[q] = -9
        hits += len(set(got["vec_id"]) & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.92 * 5 * 250


def test_hashed_sample_is_the_lowest_hashes_at_any_size(spark):
    for rows in (0, 50, 150, 5_000):
        df = spark.range(rows).withColumnRenamed("id", "doc_id")
        lowest = [r.doc_id for r in df.orderBy(F.xxhash64("doc_id")).limit(100).collect()]
        assert [r.doc_id for r in hashed_sample(df, "doc_id", 100).collect()] == lowest


def test_adverts_do_not_end_a_text_without_article():
    # Made-up page.
    long = "Una frase abbastanza lunga da contare come testo. " * 3
    page = (f"<body><nav>menu</nav><div><p>Uno. {long}</p><div class='ad'>Offerta</div><form>Cerca</form><p>Due. {long}</p></div>"
            f"<div class='comments'><p>Commento. {long}</p></div><p>Coda</p><footer>fine</footer></body>")
    assert main_text(page) == f"Uno. {long}".strip() + "\n\n" + f"Due. {long}".strip()
