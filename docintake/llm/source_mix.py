"""Mixing sources to target shares with balanced sampling by the cube method.

Each source gets a target number of words.  Divided by what the source holds,
this is how often each of its documents should appear: whole repeats for all,
and one more for some, each document with the same probability.  Drawing
these one by one would miss the target by chance.  The cube method instead
moves all probabilities together, along directions that change neither the
expected number of words nor of documents, until nearly all are 0 or 1.

A direction is aimed at the largest undecided document and spread over the
next ones, so large documents are settled while many small ones can make up
for them.  Documents are settled in blocks; the two or so that stay open in
each block meet in the next pass, and the last few are set to whatever comes
nearest the target.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docintake.llm.tasks import map_groups, read
from docintake.llm.words import WORD_PATTERN
from docintake.operators.common import broadcast_if_small, materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_DOCS = 10_000
# Documents over which one move is spread.
SPREAD = 64


def mix_sources(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """How many copies of each row of ``docs`` (doc_id, text, source) a weighted mix takes.

    Sources in order of code points, null last, take ``weights`` in turn and
    share the words of the whole table by them.  A target stops at
    ``max_repeats`` times what its source holds; the rest is shared among the
    others by weight.  Returns doc_id, row_key (a hash of id and text), source,
    size (words), source_size, target, copies and taken = copies * size.

    - A null or empty text has no words: it is given copies like any other, and takes nothing.
    - A source without words has target 0 and is not copied.
    - Repeated rows are separate documents, each with its own copies.
    - An empty table gives an empty result; further columns are ignored.
    - The same rows give the same mix, however they are partitioned.
    """
    sizes = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")), "source_mix")
    targets = materialize(_targets(sizes, weights, max_repeats), "source_mix")
    small = broadcast_if_small(targets)
    rows = sizes.join(small, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "row_key", "size", "source_id", "docs",
        F.floor("rate").alias("copies"), (F.col("rate") - F.floor("rate")).alias("chance"))
    largest = targets.agg(F.max("docs")).first()[0] or 0
    settled = []
    while True:
        last = largest <= block_docs
        blocks = F.lit(0) if last else F.pmod(
            F.xxhash64("row_key"), F.ceil(F.lit(largest) / block_docs).cast("long")).cast("int")
        passed = materialize(map_groups(rows.withColumn("block", blocks), ("source_id", "block"),
                                        _settle(last), _SETTLED), "source_mix")
        if last:
            settled.append(passed)
            break
        settled.append(passed.where("chance = 0"))
        rows = passed.where("chance > 0")
        # Hardly more than two documents stay open in a block.
        largest = rows.groupBy("source_id").count().agg(F.max("count")).first()[0] or 0
    mixed = settled[0]
    for more in settled[1:]:
        mixed = mixed.unionByName(more)
    return mixed.join(small, "source_id").select(
        "doc_id", "row_key", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def _targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row per source with its target and the rate at which its documents are taken.

    Every source gets weight * level words unless it is full before; the level
    that uses up all words is the largest of those found by filling sources in
    the order in which they become full.
    """
    held = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    ranked = held.withColumn("source_id", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).cast("long"))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]),
                          (F.pmod(F.col("source_id") - 1, F.lit(len(weights))) + 1).cast("int"))
    filled = ranked.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_id")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = filled.withColumn("level", (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    ) / F.sum("weight").over(after))
    target = F.least(F.col("weight") * F.max("level").over(everything), F.col("most").cast("double"))
    return level.withColumn("target", target.cast("double")).select(
        "source", "source_id", "docs", "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
        .otherwise(0.0).alias("rate"))


_SETTLED = "source_id long, doc_id long, row_key long, size long, copies long, chance double"


def _settle(last: bool):
    """Step that decides the extra copy of a block's documents; in the last pass all of them."""
    def step(table: pa.Table):
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending"), ("row_key", "ascending")])
        size = table.column("size").to_numpy().astype(float)
        chance = table.column("chance").to_numpy().copy()
        seed = [table.column("source_id")[0].as_py(), table.column("block")[0].as_py(), table.num_rows]
        chance = _move_to_corners(size, chance, np.random.default_rng(seed))
        open_ = np.flatnonzero((chance > 0) & (chance < 1))
        if last and len(open_):
            wanted = float(size[open_] @ chance[open_])
            chance[open_] = min(itertools.product((0.0, 1.0), repeat=len(open_)),
                                key=lambda pick: abs(float(size[open_] @ pick) - wanted))
        taken = (chance == 1).astype(np.int64)
        columns = [table.column(c).combine_chunks() for c in ("source_id", "doc_id", "row_key", "size")]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(table.column("copies").to_numpy() + taken), pa.array(np.where(taken, 0.0, chance))],
            ["source_id", "doc_id", "row_key", "size", "copies", "chance"])

    return step


def _move_to_corners(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chance`` to 0 or 1 but for about two entries, keeping its sum and that of size * chance.

    ``size`` is in descending order.  The direction for the first open entry is
    its unit vector without the parts along the two balanced totals.
    """
    waiting = np.flatnonzero((chance > 1e-9) & (chance < 1 - 1e-9))
    chance = np.where(chance >= 1 - 1e-9, 1.0, np.where(chance <= 1e-9, 0.0, chance))
    window, rest = waiting[:SPREAD], SPREAD
    while len(window) > 1:
        s, p = size[window], chance[window]
        centred = s - s.mean()
        spread = float(centred @ centred)
        for aim in range(len(window)):  # an entry whose size no other shares out cannot move; then the next is aimed at
            move = np.full(len(window), -1 / len(window))
            move[aim] += 1
            if spread > 0:
                move -= centred[aim] / spread * centred
            move[np.abs(move) < 1e-12] = 0
            if move.any():
                break
        else:
            break
        up, down = move > 0, move < 0
        forth = min(((1 - p[up]) / move[up]).min(initial=np.inf), (p[down] / -move[down]).min(initial=np.inf))
        back = min((p[up] / move[up]).min(initial=np.inf), ((1 - p[down]) / -move[down]).min(initial=np.inf))
        p = p + move * (forth if rng.random() * (forth + back) < back else -back)
        p[p < 1e-9] = 0
        p[p > 1 - 1e-9] = 1
        chance[window] = p
        still = window[(p > 0) & (p < 1)]
        new = waiting[rest:rest + len(window) - len(still)]
        rest += len(new)
        window = np.concatenate([still, new])
    return chance


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix of :func:`mix_sources` takes them: each row as often as it has copies."""
    picks = mix_sources(docs, **options).select("row_key", "copies")
    # Equal rows share a key; they are numbered on both sides, so each gets its own copies.
    picks = picks.withColumn("n", F.row_number().over(Window.partitionBy("row_key").orderBy("copies")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"))
    rows = rows.withColumn("n", F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(1))))
    return (rows.join(picks.where("copies > 0"), ["row_key", "n"])
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mix_sources(read(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
