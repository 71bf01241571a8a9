"""Running numpy and Arrow steps inside Spark tasks, and finding connected groups of ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.operators.common import materialize
from docintake.session import ship_package

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16 << 20


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` in the folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def hashed_sample(df: DataFrame, key: str, most: int, rows: int | None = None) -> DataFrame:
    """At most ``most`` rows of ``df``: those whose ``key`` hashes lowest, the same ones on every run.

    Rows that cannot be among them are left out by their hash alone, with room
    for twice as many, so the rows that are sorted do not grow with the table.
    ``rows`` is the number of rows of ``df``, counted here if not given.
    """
    rows = df.count() if rows is None else rows
    if rows > 2 * most:
        df = df.where(F.xxhash64(key) < F.lit((2 * most << 64) // rows - (1 << 63)))
    return df.orderBy(F.xxhash64(key), key).limit(most)


def map_batches(df: DataFrame, step: Callable, schema: str) -> DataFrame:
    """Run ``step`` over the Arrow batches of each partition; batches are bounded by bytes."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))
    return df.mapInArrow(step, schema)


def map_groups(df: DataFrame, keys: tuple[str, ...], step: Callable, schema: str) -> DataFrame:
    """Run ``step(table)`` once per group of rows equal in the integer columns ``keys``.

    Rows are hash-partitioned and sorted by the keys, so a task holds one group
    at a time; callers bound the size of a group.  ``step`` returns a record
    batch or None.
    """
    def run(batches):
        for table in sorted_groups(batches, keys):
            found = step(table)
            if found is not None and found.num_rows:
                yield found

    placed = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(placed, run, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """One table per run of rows with equal ``keys``, across batch borders."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(n, bool)
        new[0] = True
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        starts = np.flatnonzero(new).tolist()
        for start, stop in zip(starts, [*starts[1:], n]):
            key = tuple(c[start] for c in columns)
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it can reach.

    Alternates two star steps until every component is a star around its
    smallest node: first each node hands its larger neighbours to the smallest
    one it knows, then its smaller ones.  The number of rounds grows with the
    logarithm of the graph, and every round is written to the shared folder,
    so a lost executor costs one round at most.
    """
    stars = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    while True:
        centres = stars.select(F.col("b").alias("a"))
        chained = stars.join(centres, "a", "left_semi").limit(1).count()
        doubled = stars.groupBy("a").count().where("count > 1").limit(1).count()
        if not chained and not doubled:
            break
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a and b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = materialize(large, job)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        stars = materialize(small, job)
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
