from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import BASES, SF, assert_matches_sql
from docintake.functions import formats
from docintake.functions import paths as P
from docintake.operators import files as fops
from docintake.operators.common import number_rows
from docintake.plans import files as fplans
from docintake.plans import geometry as gplans


def test_path_parts(spark):
    names = ["in/Ricevute.pdf", "a.tar.gz", ".hidden", "noext", "dot.", "x/sp ace+1.PDF", "..x"]
    df = spark.createDataFrame([(n,) for n in names], "path string")
    got = {r.path: (r.name, r.stem, r.suffix, r.ext) for r in df.select(
        "path", P.file_name("path").alias("name"), P.stem("path").alias("stem"), P.suffix("path").alias("suffix"),
        P.extension("path").alias("ext")).collect()}
    assert got["in/Ricevute.pdf"] == ("Ricevute.pdf", "Ricevute", ".pdf", "pdf")
    assert got["a.tar.gz"] == ("a.tar.gz", "a.tar", ".gz", "gz")
    assert got[".hidden"] == (".hidden", ".hidden", "", "")
    assert got["noext"] == ("noext", "noext", "", "")
    assert got["dot."] == ("dot.", "dot.", "", "")
    assert got["x/sp ace+1.PDF"] == ("sp ace+1.PDF", "sp ace+1", ".PDF", "PDF")


def test_path_join(spark):
    df = spark.createDataFrame([("./out", "src1", "a b+1.pdf"), ("s3a://b/o/", "x", "y")], "a string, b string, c string")
    got = [r.j for r in df.select(P.path_join("a", "b", "c").alias("j")).collect()]
    assert got == ["out/src1/a b+1.pdf", "s3a://b/o/x/y"]


def test_numbering_ignores_partitioning(spark):
    keys = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    keys = keys.union(keys.limit(300))
    a = sorted(tuple(r) for r in number_rows(keys, "k", partitions=1).collect())
    b = sorted(tuple(r) for r in number_rows(keys.repartition(13), "k", partitions=7).collect())
    assert a == b == [(f"k{i:05d}", i) for i in range(5000)]


def test_numbering_with_a_hot_key(spark):
    # One key fills a third of the rows; it still gets exactly one position.
    keys = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("k01500")).otherwise(F.format_string("k%05d", F.col("id"))).alias("k"))
    got = sorted(tuple(r) for r in number_rows(keys.repartition(5), "k", start=1, partitions=6).collect())
    want_keys = sorted({"k01500"} | {f"k{i:05d}" for i in range(3000) if i % 3})
    assert got == [(k, i + 1) for i, k in enumerate(want_keys)]


@pytest.mark.parametrize("base", BASES)
@pytest.mark.parametrize("job,sql", [
    (fplans.count_files, fplans.FILE_COUNTS_SQL),
    (fplans.number_documents, fplans.PATH_POSITIONS_SQL),
    (fplans.union_listings, fplans.LISTINGS_SQL),
    (fplans.path_join, fplans.JOINED_PATHS_SQL),
    (fplans.path_parts, fplans.PATH_PARTS_SQL),
    (fplans.filter_extensions, fplans.ALLOWED_FILES_SQL),
    (fplans.duplicate_file_contents, fplans.DUPLICATE_CONTENTS_SQL),
    (fplans.redelivered_paths, fplans.REDELIVERED_PATHS_SQL),
    (fplans.format_mismatch_files, fplans.FORMAT_MISMATCHES_SQL),
    (gplans.sweep_parameters, gplans.SWEEP_SQL),
    (gplans.zoom_to_dpi, gplans.ZOOM_DPI_SQL),
    (gplans.box_from_xywh, gplans.CORNER_BOX_SQL),
    (gplans.scale_box, gplans.SCALED_BOX_SQL),
    (gplans.output_name, gplans.OUTPUT_NAMES_SQL),
])
def test_jobs_match_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), base, sql)


def test_counting_does_not_read_content(spark):
    plan = fplans.count_files(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan


def test_digests_not_bodies_are_shuffled(spark):
    plan = fplans.redelivered_paths(spark, SF)._jdf.queryExecution().executedPlan().toString()
    exchange = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchange and not any("content" in line for line in exchange)


def test_redeliveries_ties_and_changes(spark):
    # Made-up deliveries: same bytes twice, changed bytes, a tie on time, times around a DST change.
    rows = [
        (1, "a.pdf", dt(2024, 3, 1, 10), b"same"), (2, "a.pdf", dt(2024, 3, 2, 10), b"same"),
        (3, "b.pdf", dt(2024, 10, 27, 2, 30), b"one"), (4, "b.pdf", dt(2024, 10, 27, 2, 10), b"two"),
        (7, "c.pdf", dt(2025, 1, 1), b"x"), (5, "c.pdf", dt(2025, 1, 1), b"x"), (6, "c.pdf", dt(2024, 1, 1), b"y"),
        (8, "d.pdf", dt(2024, 5, 5), b"only"),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, modification_time timestamp_ntz, content binary")
    got = {r.path: (r.deliveries, r.latest_file_id, r.changed) for r in fops.redelivered(files).collect()}
    assert got == {"a.pdf": (2, 2, False), "b.pdf": (2, 3, True), "c.pdf": (3, 7, True)}
    latest = sorted((r.path, r.file_id) for r in fops.latest_per_path(files).collect())
    assert latest == [("a.pdf", 2), ("b.pdf", 3), ("c.pdf", 7), ("d.pdf", 8)]


def test_signatures_on_short_and_missing_bytes(spark):
    # Made-up leading bytes: complete, cut short, empty and missing.
    rows = [(1, b"%PDF-1.4"), (2, b"%PDF"), (3, b"\x89PNG\r\n\x1a\n...."), (4, b"\x89PNG\r\n"), (5, b"\xff\xd8\xff\xe0"),
            (6, b""), (7, None)]
    df = spark.createDataFrame(rows, "id int, content binary")
    got = {r.id: r.f for r in df.select("id", formats.detected_format("content").alias("f")).collect()}
    assert got == {1: "pdf", 2: "unknown", 3: "png", 4: "unknown", 5: "jpeg", 6: "unknown", 7: "unknown"}
