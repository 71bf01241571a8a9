"""Scoring texts with a log-bilinear language model.

The model predicts the next token from the two before it.  Its vocabulary is
the most frequent words; every other word shares one class and is then told
apart by its own count, so the probabilities of all tokens add up to one.  The
score of a word is the product of its vector with the sum of the vectors of
the words before it, plus a bias.

Counting covers the whole training text: word counts, and counts of word
triples over the vocabulary.  The vectors are learnt from the triples with
noise-contrastive estimation, which tells real next words from drawn ones and
needs no sum over the vocabulary.  Several learners train on their own part of
the triples, and their parameters are averaged after each round.  Scoring
needs that sum, but only once per pair of preceding classes: batched matrix
products give it for all pairs, and tasks look it up.

Counts of the most frequent words are sent to every task; only rarer words of
a text are joined to the count table, so no word makes a hot join key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm.tasks import map_batches, read
from docintake.llm.words import word_hashes
from docintake.operators.common import materialize

VOCABULARY = 511
DIMENSIONS = 24
# Counts of this many words (16 bytes each) go to every task.
SENT_COUNTS = 65_536
LEARNERS = 6
ROUNDS = 3
# Steps of a learner in each round, at least, and triples in each of them, about.
STEPS = 150
EXAMPLES = 4096
NOISE = 128
RATE = 0.1
#: Key of the token that ends every text; no word is likely to share it.
END = np.uint64(0x656E64)


def tokens(texts: pa.Array):
    """Like ``word_hashes``, with the end token after the words of each text."""
    for first, end, words, bounds in word_hashes(texts):
        yield first, end, np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _classes(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Index into the sorted ``vocabulary``, or its length for any other word."""
    if not len(vocabulary):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, len(vocabulary))


def _before(classes: np.ndarray, bounds: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the last and the last but one token; ``start`` before a text begins."""
    last, earlier = np.full(len(classes), start), np.full(len(classes), start)
    last[1:], earlier[2:] = classes[:-1], classes[:-2]
    firsts = bounds[:-1]
    last[firsts] = earlier[firsts] = start
    seconds = firsts[firsts + 1 < bounds[1:]] + 1
    earlier[seconds] = start
    return last, earlier


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each token, as a hash, occurs in ``texts``."""
    def run(batches):
        for batch in batches:
            found = [t[2] for t in tokens(batch.column("text"))]
            words, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return map_batches(texts.select("text"), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _count_triples(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(code, n): how often each class follows two others."""
    size = len(vocabulary) + 2

    def run(batches):
        for batch in batches:
            codes = []
            for _, _, words, bounds in tokens(batch.column("text")):
                c = _classes(words, vocabulary)
                last, earlier = _before(c, bounds, size - 1)
                codes.append((earlier * size + last) * size + c)
            found, n = np.unique(np.concatenate(codes) if codes else np.zeros(0, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["code", "n"])

    return map_batches(texts.select("text"), run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _train(triples: DataFrame, share: np.ndarray) -> dict[str, np.ndarray]:
    """Vectors and biases for the classes, whose shares of all tokens are ``share``."""
    rng = np.random.default_rng(1)
    size = len(share) + 1
    model = {"last": rng.normal(0, 0.05, (size, DIMENSIONS)), "earlier": rng.normal(0, 0.05, (size, DIMENSIONS)),
             "word": rng.normal(0, 0.05, (len(share), DIMENSIONS)), "bias": np.log(share)}
    # Frequent triples are split evenly among the learners, so that their parts are alike.
    parts = triples.withColumn("learner", F.explode(F.when(
        F.col("n") >= LEARNERS, F.sequence(F.lit(0), F.lit(LEARNERS - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("code"), F.lit(LEARNERS)).cast("int")))))
    parts = materialize(parts.select("learner", "code", F.when(
        F.col("n") >= LEARNERS, F.col("n") / LEARNERS).otherwise(F.col("n").cast("double")).alias("n"))
        .repartition(LEARNERS, "learner").sortWithinPartitions("learner", "code"), "language_model")
    for round_ in range(ROUNDS):
        learnt = _learn(parts, model, share, round_).collect()  # one row of bounded size per learner
        if not learnt:
            break
        weights = np.array([r.weight for r in learnt])
        for k, old in model.items():
            found = np.stack([np.frombuffer(r[k], np.float32) for r in learnt])
            model[k] = (weights @ found / weights.sum()).reshape(old.shape)
    return model


def _learn(parts: DataFrame, model: dict[str, np.ndarray], share: np.ndarray, round_: int) -> DataFrame:
    names = list(model)

    def run(groups):
        held: dict[int, list] = {}
        for batch in groups:
            learner = batch.column("learner").to_numpy()
            for k in np.unique(learner):
                mine = learner == k
                held.setdefault(int(k), []).append(
                    (batch.column("code").to_numpy()[mine], batch.column("n").to_numpy()[mine]))
        for k, found in held.items():
            code, n = (np.concatenate(c) for c in zip(*found))
            trained = _contrast(code, n, model, share, np.random.default_rng([round_, k]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(n.sum())]), *[pa.array([trained[m].astype(np.float32).tobytes()]) for m in names]],
                ["weight", *names])

    # Each learner's rows are brought together, however the written files are read.
    placed = parts.repartition(LEARNERS, "learner")
    return map_batches(placed, run, "weight double, " + ", ".join(f"{m} binary" for m in names))


def _contrast(code: np.ndarray, n: np.ndarray, model: dict[str, np.ndarray], share: np.ndarray,
              rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Noise-contrastive steps with a rate that adapts to each parameter.

    Every triple takes part with its whole count: a rare one in a single step,
    a frequent one spread evenly over many, so that all steps weigh alike.
    """
    size = len(share) + 1
    m = {k: v.astype(np.float32) for k, v in model.items()}
    seen = {k: np.full(v.shape, 1e-3, np.float32) for k, v in m.items()}
    drawn_often = np.log(NOISE * share).astype(np.float32)
    noise_sums = np.cumsum(share)
    steps = max(STEPS, -(-len(code) // EXAMPLES))
    times = np.clip(np.rint(n * (steps * EXAMPLES / n.sum())), 1, steps).astype(np.int64)
    part = np.repeat(np.arange(len(code)), times)
    turn = np.arange(len(part)) - np.repeat(np.cumsum(times) - times, times)
    at = (rng.integers(steps, size=len(code))[part] + turn * steps // times[part]) % steps
    part = part[np.argsort(at, kind="stable")]
    ends = np.cumsum(np.bincount(at, minlength=steps))
    weight = (n / times * (steps / n.sum())).astype(np.float32)

    def add(name, rows, gradient):
        order = np.argsort(rows, kind="stable")
        found, starts = np.unique(rows[order], return_index=True)
        g = np.add.reduceat(gradient[order], starts, axis=0)
        seen[name][found] += g * g
        m[name][found] += RATE * g / np.sqrt(seen[name][found])

    for start, end in zip([0, *ends[:-1]], ends):
        if start == end:
            continue
        picked, w = code[part[start:end]], weight[part[start:end]][:, None]
        word, last, earlier = picked % size, picked // size % size, picked // size // size
        noise = np.minimum(np.searchsorted(noise_sums, rng.random(NOISE) * noise_sums[-1]), len(share) - 1)
        context = m["last"][last] + m["earlier"][earlier]
        real = (context * m["word"][word]).sum(1) + m["bias"][word] - drawn_often[word]
        false = context @ m["word"][noise].T + m["bias"][noise] - drawn_often[noise]
        up = w / (1 + np.exp(real))[:, None]
        down = -w / (1 + np.exp(-false))
        to_context = up * m["word"][word] + down @ m["word"][noise]
        words = np.concatenate([word, noise])
        to_word = np.concatenate([up * context, down.T @ context])
        add("last", last, to_context)
        add("earlier", earlier, to_context)
        add("word", words, to_word)
        add("bias", words, np.concatenate([up[:, 0], down.sum(0)]))
    return m


def _normalisers(model: dict[str, np.ndarray]) -> np.ndarray:
    """Logarithm of the summed scores of all classes, for every pair of preceding classes."""
    out = np.empty((len(model["last"]), len(model["earlier"])), np.float32)
    for i, last in enumerate(model["last"]):
        scores = (last + model["earlier"]) @ model["word"].T + model["bias"]
        top = scores.max(1)
        out[i] = top + np.log(np.exp(scores - top[:, None]).sum(1))
    return out


def score_texts(training: DataFrame, docs: DataFrame) -> DataFrame:
    """Log10 probability of each text of ``docs`` under a model learnt from the texts of ``training``.

    Letters A-Z count as a-z; every text ends with an end token.  Returns the
    columns of ``docs`` but ``text``, and n_tokens, n_known (tokens that occur
    in training), train_tokens, base_score (each token by its own smoothed
    count) and score (the model).

    - A null, empty or blank text is the end token alone.
    - Without training texts every token is unseen and both scores are 0.
    - Repeated rows are scored, and counted in training, once each.
    - An empty table gives an empty result; columns named like a result are replaced.
    """
    spark = docs.sparkSession
    counts = materialize(count_words(training), "language_model")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    sent = counts.orderBy(F.desc("n"), "word").limit(SENT_COUNTS).collect()  # at most SENT_COUNTS rows
    often = np.array([r.word for r in sent], np.int64).view(np.uint64)
    often_n = np.array([r.n for r in sent], np.int64)
    vocabulary, vocabulary_n = often[:VOCABULARY], often_n[:VOCABULARY]
    order = np.argsort(vocabulary)
    vocabulary, vocabulary_n = vocabulary[order], vocabulary_n[order]
    rare_total = total - int(vocabulary_n.sum()) + distinct - len(vocabulary) + 1
    share = np.append(vocabulary_n, max(1, total - int(vocabulary_n.sum()))).astype(float)
    share /= share.sum()
    model = _train(materialize(_count_triples(training, vocabulary), "language_model"), share)
    order = np.argsort(often)
    shared = spark.sparkContext.broadcast({
        **{k: v.astype(np.float32) for k, v in model.items()}, "sums": _normalisers(model), "vocabulary": vocabulary,
        "often": often[order], "often_log": np.log10(often_n[order] + 1.0)})
    others = [c for c in docs.columns if c not in
              ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]

    def run(batches):
        m = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column("text")
            size = len(texts)
            sums = {k: np.zeros(size) for k in ("known_log", "model")}
            n_tokens, n_known, n_rare = (np.zeros(size, np.int64) for _ in range(3))
            rest, lengths = [], np.zeros(size, np.int64)
            for first, end, words, bounds in tokens(texts):
                part, starts = slice(first, end), bounds[:-1]
                at = _classes(words, m["often"])
                sent_too = at < len(m["often"])
                logs = np.append(m["often_log"], 0.0)[at]
                c = _classes(words, m["vocabulary"])
                last, earlier = _before(c, bounds, len(m["vocabulary"]) + 1)
                scores = np.einsum("ij,ij->i", m["last"][last] + m["earlier"][earlier], m["word"][c])
                scores = (scores + m["bias"][c] - m["sums"][last, earlier]).astype(float) / np.log(10)
                rare = c == len(m["vocabulary"])
                n_tokens[part] = np.diff(bounds)
                n_known[part] = np.add.reduceat(sent_too, starts, dtype=np.int64)
                n_rare[part] = np.add.reduceat(rare, starts, dtype=np.int64)
                lengths[part] = n_tokens[part] - n_known[part]
                sums["known_log"][part] = np.add.reduceat(logs, starts)
                sums["model"][part] = np.add.reduceat(scores + np.where(rare, logs, 0.0), starts)
                rest.append(words[~sent_too])
            words = np.concatenate(rest).view(np.int64) if rest else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + size)), *[batch.column(f"c{i}") for i in range(len(others))],
                 pa.array(n_tokens), pa.array(n_known), pa.array(n_rare), pa.array(sums["known_log"]),
                 pa.array(sums["model"]), pa.ListArray.from_arrays(pa.array(ends), pa.array(words))],
                ["row", *[f"c{i}" for i in range(len(others))], "n_tokens", "n_sent", "n_rare", "sent_log",
                 "model", "rest"])
            row += size

    kinds = "".join(f"c{i} {docs.schema[c].dataType.simpleString()}, " for i, c in enumerate(others))
    scored = materialize(map_batches(
        docs.select("text", *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]), run,
        f"row long, {kinds}n_tokens long, n_sent long, n_rare long, sent_log double, model double, rest array<long>"),
        "language_model")
    looked_up = (scored.select("row", F.explode("rest").alias("word")).join(counts, "word")
                 .groupBy("row").agg(F.count(F.lit(1)).alias("n_found"), F.sum(F.log10(F.col("n") + 1.0)).alias("log")))
    known_log = F.col("sent_log") + F.coalesce("log", F.lit(0.0))
    return scored.drop("rest").join(looked_up, "row", "left").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(others)], "n_tokens",
        (F.col("n_sent") + F.coalesce("n_found", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (known_log - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + F.coalesce("log", F.lit(0.0)) - F.col("n_rare") * float(np.log10(rare_total))).alias("score"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents by a model learnt from about six sevenths of them."""
    docs = read(spark, base, "documents").select("doc_id", "text").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)))
    return score_texts(docs.where("not held_out"), docs)
