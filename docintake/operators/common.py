"""Shared plan helpers: size-checked broadcast, gap-free numbering, lineage cuts, spreading CPU-heavy
work over every core, and meeting requests with file bodies once per distinct unit of work."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docintake.session import work_path

# Rule tables up to this many rows are broadcast; anything larger is joined by shuffle.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    The check reads one row past the bound, so it costs little even for a large
    table; past the bound the join is left to Catalyst and AQE.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, cutting lineage.

    Used where a later step must see exactly the same partitions as an earlier
    one (sampled range bounds, partition ids), which recomputation would not
    guarantee, and where executors may be lost between the two.
    """
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, key: str, name: str = "position", start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Gap-free position of each distinct ``key`` in ascending order, from ``start``.

    An unpartitioned window would pull every key through one task.  Instead the
    keys are first made distinct (partially before the shuffle, so a key that
    fills a third of the input travels as one row per task, not as all of its
    copies), then range-partitioned, with ranges sampled from distinct keys
    so they hold equal shares, sorted within the range and tagged with their
    partition and index.  That result is materialised so the sampled ranges
    stay fixed; the per-range counts, one row per partition, give each
    range's offset through a small window and a broadcast join.  Positions do
    not depend on the number of partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.select(key)
        .distinct()
        .repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .select(
            key,
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_idx"),
        )
    )
    tagged = materialize(ranged, "numbering")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return tagged.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_idx") + F.lit(start)).cast("long").alias(name)
    )


def materialize_to(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# CPU-heavy steps get this many tasks per core, so one slow task (a large
# image, a long PDF) does not leave the other cores idle at the end of a stage.
TASKS_PER_CORE = 3


def parallelism(spark) -> int:
    """Tasks to aim for in CPU-heavy steps: a few per core of the cluster, at least the shuffle width."""
    return max(spark.sparkContext.defaultParallelism * TASKS_PER_CORE,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` across :func:`parallelism` tasks when it has fewer partitions.

    Pixel and PDF steps cost CPU per row, not per byte, so a small input that
    Spark would read as one split must still be spread over every core.  An
    input that already has enough partitions is left as it is, so large scans
    are not shuffled for nothing.  ``df`` is a scan, filtered or projected at
    most, so asking for its partitions starts no job.
    """
    n = parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n, *[F.col(k) for k in keys])


# Bucket lists (file, salt) up to this many rows are broadcast when files are matched to them:
# two longs a row, about 25 MB as a hashed relation on each executor.  Longer lists are
# joined by shuffle, which moves each body once more.
BUCKETS_BROADCAST_ROWS = 500_000
# Pieces of work on one file that may share a copy of its body.
WORK_PER_BODY = 8


# Computed bytes that one task returns, about: a Parquet writer looks at its memory only every hundred
# rows, so a task must not return more large images than fit in memory at once.
RESULT_BYTES = 32 << 20


def tasks_for(spark, result_bytes: int | None) -> int:
    """Tasks that share ``result_bytes`` of computed images, at least :func:`parallelism`."""
    return max(parallelism(spark), -(-int(result_bytes or 0) // RESULT_BYTES))


def join_files_spread(requests: DataFrame, files: DataFrame, file_key: str = "file_id",
                      work: tuple[str, ...] = ("request_id",), result_bytes: str | None = None) -> DataFrame:
    """Requests joined to their files' bodies, spread over all tasks, bodies moved per bucket.

    A plain join followed by a repartition by file would copy a file's body
    into every request row and shuffle each copy.  Instead each request gets
    a bucket, (file, salt of ``work``) with one salt value per few pieces of
    work asked of that file, at most one per task; the distinct buckets (ids only) pick the file bodies, each body
    copied once per bucket it serves, so a file is copied at most once per
    task however many requests name it; requests and bodies are
    hash-partitioned alike on the bucket, so the join needs no further
    exchange; and rows are sorted by file and work so that a task decodes
    each file once.  A file holding a third of all requests spreads over
    every task.  With a column ``result_bytes``, the size of what each row's
    work will return, there are as many tasks and buckets as these sizes need.
    """
    spark = requests.sparkSession
    size = F.col(result_bytes) if result_bytes else F.lit(0)
    n = tasks_for(spark, requests.agg(F.sum(size)).first()[0] if result_bytes else 0)
    asked = requests.groupBy(F.col(file_key).alias("_file")).agg(F.least(F.lit(n), F.greatest(
        F.ceil(F.count(F.lit(1)) / WORK_PER_BODY), F.ceil(F.sum(size) / RESULT_BYTES))).alias("_salts"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in work]), F.col("_salts")).alias("_salt")
    req = (requests.join(broadcast_if_small(asked, BUCKETS_BROADCAST_ROWS), F.col(file_key) == F.col("_file"))
           .select(*[requests[c] for c in requests.columns], salt))
    buckets = req.select(file_key, "_salt").distinct()
    bodies = files.join(broadcast_if_small(buckets, BUCKETS_BROADCAST_ROWS), file_key)
    left = req.repartition(n, F.col(file_key), F.col("_salt"))
    right = bodies.repartition(n, F.col(file_key), F.col("_salt"))
    return (left.join(right, [file_key, "_salt"]).drop("_salt")
            .sortWithinPartitions(file_key, *work))


# Requests that travel with one copy of a unit of work; a unit asked for more often is computed once per so many.
REQUESTS_PER_UNIT = 1_000


def per_distinct_work(requests: DataFrame, files: DataFrame, work: tuple[str, ...],
                      compute: Callable[[DataFrame], DataFrame], file_key: str = "file_id") -> DataFrame:
    """Compute once per distinct (file, ``work``) and give each result to every request asking for it.

    Many requests may ask the same of one file (the same zoom of a popular
    photo).  They are grouped into units of work over ids and parameters
    alone; each unit carries its requests as the array ``asked``, in lists of
    bounded length.  The units meet the file bodies and go to ``compute``,
    which returns one or more rows per unit and passes ``asked`` on.  Results
    are then handed to their requests within the task that made them, so no
    computed image is ever shuffled; a ``compute`` that does so itself returns
    no ``asked``.  If ``requests`` has a column ``result_bytes``, the size of
    the result that a request will get, lists are kept short enough for a task
    to return their results, and large results are spread over more tasks.
    """
    unit = (file_key, *work)
    sized = "result_bytes" in requests.columns
    size = F.col("result_bytes") if sized else F.lit(0)
    others = [c for c in requests.columns if c not in (*unit, "result_bytes")]
    popular = (requests.groupBy(*[F.col(c).alias(f"_{c}") for c in unit])
               .agg(F.greatest(F.ceil(F.count(F.lit(1)) / REQUESTS_PER_UNIT), F.least(
                   F.count(F.lit(1)), F.ceil(F.sum(size) / RESULT_BYTES))).alias("_lists")).where("_lists > 1"))
    same = F.lit(True)
    for c in unit:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    listed = requests.join(broadcast_if_small(popular), same, "left").withColumn(
        "_list", F.pmod(F.xxhash64(*others), F.coalesce("_lists", F.lit(1))))
    units = listed.groupBy(*unit, "_list").agg(
        F.collect_list(F.struct(*others)).alias("asked"), F.sum(size).alias("result_bytes"))
    results = compute(join_files_spread(units, files, file_key=file_key, work=(*work, "_list"),
                                        result_bytes="result_bytes" if sized else None))
    if "asked" not in results.columns:
        return results
    return (results.withColumn("_request", F.explode("asked"))
            .select("_request.*", *[c for c in results.columns if c != "asked"]))
