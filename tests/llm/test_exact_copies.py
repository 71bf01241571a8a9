"""Exact copies over several deliveries, against grouping by text."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from docintake.llm import exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    return sorted((doc, max(ids), len(ids), doc == max(ids)) for ids in groups.values() for doc in ids)


def found(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect())


def deliver(spark, rows, source):
    (spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
     .repartition(3).write.mode("append").parquet(source))


def test_copies_over_deliveries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_copies, "PART_DOCS", 7)  # the common text meets its copies in many parts
    rng = random.Random(5)
    texts = ["the same text"] * 40 + ["", None, "a", "A", "a ", "ab" * 30_000, "ab" * 30_000 + "c"] * 2
    rows = [(i, rng.choice(texts)) for i in rng.sample(range(10_000), 300)]
    source, place = str(tmp_path / "source"), str(tmp_path / "place")
    for part in (rows[:100], rows[100:250], rows[250:]):
        deliver(spark, part, source)
        exact_copies.take_arrived(spark, source, place)
    got = exact_copies.exact_copies(spark, source, place)  # nothing new has arrived
    assert found(got) == expected(rows)
    digests = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert {(r.doc_id, r.text_digest) for r in got.collect()} == {tuple(r) for r in digests}


def test_texts_that_share_a_digest_are_told_apart(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "c", "dd", "ee", "fff"])) for i in range(60)]
    deliver(spark, rows, str(tmp_path / "source"))
    got = exact_copies.exact_copies(spark, str(tmp_path / "source"), str(tmp_path / "place"),
                                    digest=lambda text: F.length(text).cast("string"))
    assert found(got) == expected(rows)


def test_repeated_and_missing_ids_and_an_empty_table(spark, tmp_path):
    deliver(spark, [(1, "x"), (1, "x"), (1, "y"), (None, "x"), (None, "z")], str(tmp_path / "a"))
    got = exact_copies.exact_copies(spark, str(tmp_path / "a"), str(tmp_path / "pa")).collect()
    assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size) for r in got) == [
        ("1", "1", 1), ("1", "1", 3), ("1", "1", 3), ("None", "1", 3), ("None", "None", 1)]
    assert sum(r.kept for r in got) == 3
    deliver(spark, [], str(tmp_path / "b"))
    assert exact_copies.exact_copies(spark, str(tmp_path / "b"), str(tmp_path / "pb")).collect() == []
