"""Source mixing, packing and the pipeline on rows made up for the test."""

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from docintake.llm import packing, source_mix

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("block", [10_000, 40])
def test_mix_meets_targets_and_repeats_itself(spark, block):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 20), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(2000, None, "a"), (2001, "", "empty"), (None, "x y", "b"), (None, "x y", "b"), (2002, "one", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs, block_docs=block).collect()
    assert len(got) == len(rows)
    held, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        held[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
    weight = dict(zip(["a", "b", "c", "empty", "small", None], [1, 2, 3, 1, 2, 3]))
    free, rest = {s for s in held if held[s]}, sum(held.values())
    want = {s: 0.0 for s in held}
    while True:  # fill the sources that cannot take their share, then share the rest again
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 3 * held[s]}
        if not full:
            break
        for s in full:
            want[s] = 3 * held[s]
            rest -= want[s]
        free -= full
    want |= {s: weight[s] * level for s in free}
    for s in held:
        assert abs(target[s] - want[s]) < 1e-6 * max(1, want[s])
        # Blocks of few documents may leave a large one to the end, which is then taken or not.
        largest = max(r.size for r in got if r.source == s)
        assert abs(taken[s] - target[s]) <= (max(20, 0.01 * target[s]) if block > 900 else largest)
    again = source_mix.mix_sources(docs.repartition(7), block_docs=block).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert source_mix.take_mix(docs, block_docs=block).count() == sum(r.copies for r in got)
    assert source_mix.mix_sources(docs.limit(0)).collect() == []


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(2)
    lengths = [rng.randint(1, 50) for _ in range(500)]
    places, offsets = packing.best_fit(lengths, 50)
    rooms, where = [], {}
    for i in sorted(range(500), key=lambda i: -lengths[i]):
        fits = [r for r in rooms if r >= lengths[i]]
        if fits:
            rooms.remove(min(fits))
        left = (min(fits) if fits else 50) - lengths[i]
        rooms.append(left)
        where[i] = left
    assert all(50 - offsets[i] - lengths[i] == left for i, left in where.items())
    assert max(places) + 1 == len(rooms)


def test_pieces_give_back_every_document(spark):
    rng = random.Random(3)
    words = ["Hello,", "WORLD.", "it's", "3.5", "a.,", "É.", "ßtraße", "x..", "I'LL", "<|endoftext|>", "<|ENDOFTEXT|>.", "ΑΣ.", "½,", "İ"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 60, 900])))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "a" * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    pieces = packing.pack_documents(docs, TOKENIZER, window=256, block_tokens=20_000).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    for i, text in rows:
        ids = np.frombuffer(b"".join(x for _, x in sorted(documents[i])), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(docs.limit(0), TOKENIZER).collect() == []


def test_accents_marks_and_capitals_give_the_same_ids():
    rng = random.Random(8)
    parts = ["T\u0308", "J\u030c", "é", "É.", "Straße,", "a.b", "x**", "##", "<|", "|>", "'S", "don't!", "ÿ&", "7;8", " ", "\n", "\u00a0", "İ", "ǅ", "a"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)] + ["<|endoftext|> <|ENDOFTEXT|>", "A", "."]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as file:
        tokens = packing.TokenIds(file.read())
    for batch in (texts[:200], texts[200:], texts):
        for text, ids in zip(batch, tokens.encode(pa.array(batch), 1), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_tokenizers_that_join_words_are_refused(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    with pytest.raises(ValueError, match="white space"):
        packing.pack_documents(docs, os.path.join(os.path.dirname(TOKENIZER), "byte_bpe_50k.json"))


def test_pipeline_keeps_one_copy_and_all_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 7))) for _ in range(500)]
    clean = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(200)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate([*clean, clean[7], clean[7] + " end"])]
    rows.append((500, "#$%&" * 500, "en", "s0", 2000))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [list(range(202)), list(range(202)), list(range(200))]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_tokenising_long_batches_takes_little_memory():
    with open(TOKENIZER, encoding="utf-8") as file:
        tokens = packing.token_ids(file.read())
    texts = pa.array(["some words of a text " * 4000] * 100)
    tracemalloc.start()
    try:
        assert sum(1 for _ in tokens.encode(texts, packing.END_OF_TEXT)) == 100
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
