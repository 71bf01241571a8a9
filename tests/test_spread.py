"""Requests meeting file bodies in (file, salt) buckets: whole results, hot files spread, work kept together."""

from collections import Counter, defaultdict

import pyarrow.compute as pc
from pyspark.sql import functions as F

from docintake.operators.common import (REQUESTS_PER_UNIT, RESULT_BYTES, join_files_spread, parallelism,
                                         per_distinct_work)

# Made-up files and requests: one hot file holds a third of all requests,
# one request names a file that does not exist, zooms repeat.
FILES = [(i, f"body-{i}".encode() * (i + 1)) for i in range(1, 9)]
HOT = 3


def _requests():
    rows = []
    for rid in range(600):
        if rid % 3 == 0:
            fid = HOT
        else:
            fid = 1 + rid % 8
        rows.append((rid, fid, rid % 5))
    rows.append((10_000, 99, 2))
    return rows


def test_bucketed_join_is_the_plain_join(spark):
    files = spark.createDataFrame(FILES, "file_id long, content binary")
    reqs = spark.createDataFrame(_requests(), "request_id long, file_id long, zoom int")
    out = join_files_spread(reqs, files, work=("zoom",))
    got = sorted((r.request_id, r.file_id, r.zoom, bytes(r.content)) for r in out.collect())
    bodies = dict(FILES)
    want = sorted((rid, fid, z, bodies[fid]) for rid, fid, z in _requests() if fid in bodies)
    assert got == want


def test_hot_file_spreads_and_equal_work_meets(spark):
    files = spark.createDataFrame(FILES, "file_id long, content binary")
    reqs = spark.createDataFrame(_requests(), "request_id long, file_id long, zoom int")
    out = join_files_spread(reqs, files, work=("zoom",)).select(
        "file_id", "zoom", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("seq"))
    rows = out.collect()
    parts_of_work = defaultdict(set)
    parts_of_file = defaultdict(set)
    by_part = defaultdict(list)
    for r in rows:
        parts_of_work[(r.file_id, r.zoom)].add(r.part)
        parts_of_file[r.file_id].add(r.part)
        by_part[r.part].append((r.seq, r.file_id, r.zoom))
    # Rows asking the same of the same file share one task.
    assert all(len(p) == 1 for p in parts_of_work.values())
    # The hot file's five zooms go to more than one task, never beyond one copy per task.
    assert 1 < len(parts_of_file[HOT]) <= parallelism(spark)
    # Within a task rows come sorted by file, then work.
    for seq_rows in by_part.values():
        keys = [(f, z) for _, f, z in sorted(seq_rows)]
        assert keys == sorted(keys)


def test_default_work_is_the_request(spark):
    files = spark.createDataFrame(FILES, "file_id long, content binary")
    reqs = spark.createDataFrame(_requests(), "request_id long, file_id long, zoom int")
    out = join_files_spread(reqs, files).select("request_id", F.spark_partition_id().alias("part"))
    hot_parts = {r.part for r in out.where(F.col("request_id") % 3 == 0).collect()}
    assert len(hot_parts) > 4
    assert out.count() == len([r for r in _requests() if r[1] != 99])


def test_each_unit_computed_once_and_given_to_every_request(spark):
    files = spark.createDataFrame(FILES, "file_id long, content binary")
    # Made-up requests, with a NULL zoom among them: units are matched NULL-safely.
    rows = _requests() + [(20_000, 1, None), (20_001, 1, None)]
    reqs = spark.createDataFrame(rows, "request_id long, file_id long, zoom int")
    seen = spark.sparkContext.accumulator(0)

    def compute(joined):
        def count(batches):
            for b in batches:
                seen.add(b.num_rows)
                yield b.select(["file_id", "zoom", "asked"]).append_column(
                    "size", pc.binary_length(b.column("content")))
        return joined.select("file_id", "zoom", "asked", "content").mapInArrow(
            count, "file_id long, zoom int, asked array<struct<request_id: long>>, size int")

    out = per_distinct_work(reqs, files, ("zoom",), compute)
    got = sorted((r.request_id, r.zoom, r.size) for r in out.collect())
    bodies = dict(FILES)
    want = sorted((rid, z, len(bodies[fid])) for rid, fid, z in rows if fid in bodies)
    assert got == want
    units = {(fid, z) for _, fid, z in rows if fid in bodies}
    assert seen.value == len(units)


def test_popular_unit_travels_in_bounded_lists_and_results_are_not_shuffled(spark):
    files = spark.createDataFrame(FILES, "file_id long, content binary")
    reqs = spark.range(5 * REQUESTS_PER_UNIT).select(
        F.col("id").alias("request_id"), F.lit(HOT).cast("long").alias("file_id"), F.lit(2).alias("zoom"))
    longest = []

    def compute(joined):
        longest.append(joined.agg(F.max(F.size("asked"))).first()[0])
        return joined.select("file_id", "zoom", "asked", F.md5("content").alias("image"))

    out = per_distinct_work(reqs, files, ("zoom",), compute)
    assert out.select("request_id").distinct().count() == out.count() == 5 * REQUESTS_PER_UNIT
    assert longest[0] < 2 * REQUESTS_PER_UNIT
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Explode and projections stand above the join; no exchange comes after the result is computed.
    assert "Exchange" not in plan[:plan.index("Join")]


def test_requests_for_large_results_are_spread_over_tasks(spark):
    files = spark.createDataFrame(FILES, "file_id long, content binary")
    reqs = spark.range(60).select(F.col("id").alias("request_id"), F.lit(HOT).cast("long").alias("file_id"),
                                  F.lit(2).alias("zoom"), F.lit(RESULT_BYTES).cast("long").alias("result_bytes"))
    found = per_distinct_work(reqs, files, ("zoom",), lambda joined: joined.select(
        "file_id", "zoom", "asked", F.spark_partition_id().alias("task"))).collect()
    assert sorted(r.request_id for r in found) == list(range(60))
    most = max(Counter(r.task for r in found).values())
    assert most < 20  # all of them in one task would have to fit in memory together
