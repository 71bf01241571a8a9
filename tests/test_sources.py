import os
import re
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import BASES
from docintake.functions.text import WS
from docintake.sources import files as src
from docintake.sources.tables import read_table
from docintake.streaming import jobs

TREE = {"a.pdf": b"%PDF-a", "B.PDF": b"%PDF-b", "_u.pdf": b"%PDF-u", ".h.pdf": b"%PDF-h", "zero.pdf": b"",
        "sp ace+1.pdf": b"%PDF-s", "e.png": b"\x89PNG\r\n\x1a\n", "n.txt": b"t", "sub/c.pdf": b"%PDF-c",
        "sub/d.jpeg": b"\xff\xd8\xff\xe0"}


@pytest.fixture()
def tree(tmp_path):
    root = tmp_path / "root"
    for name, data in TREE.items():
        p = root / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    os.utime(root / "a.pdf", ns=(1_700_000_000_123_456_000, 1_700_000_000_123_456_000))
    return str(root)


def test_scan_one_folder(spark, tree):
    got = {r.path: r for r in src.scan_files(spark, tree, ".", "*.pdf").collect()}
    assert sorted(got) == ["a.pdf", "sp ace+1.pdf"]
    assert got["a.pdf"].modification_time.microsecond == 123456
    assert bytes(got["a.pdf"].content) == b"%PDF-a"


def test_scan_recursive_and_counts(spark, tree):
    got = sorted(r.path for r in src.scan_files_recursive(spark, tree).collect())
    assert got == ["a.pdf", "e.png", "sp ace+1.pdf", "sub/c.pdf", "sub/d.jpeg"]


def test_missing_folder_is_an_error(spark, tree):
    with pytest.raises(AnalysisException):
        src.scan_files(spark, tree, "nope", "*.pdf").collect()


def test_text_lines(spark):
    # Made-up text files: mixed line endings, BOM, Latin-1 bytes, blank lines, no final newline.
    data = [(1, "a.txt", b"\xef\xbb\xbf uno \r\ndue\rtre\n\n  \nquattro\n"), (2, "b.txt", b""),
            (3, "c.txt", b"caff\xe8\x85x"), (4, "d.TXT", b"skip"), (5, "e.txt", b"\n")]
    df = spark.createDataFrame(data, "file_id long, path string, content binary")
    got = sorted((r.file_id, r.line_no, r.line) for r in src.text_lines(df).collect())
    assert got == [(1, 0, "uno"), (1, 1, "due"), (1, 2, "tre"), (1, 3, ""), (1, 4, ""), (1, 5, "quattro"),
                   (3, 0, "caff\ufffdx"), (5, 0, "")]


def _lines_twin(content: bytes) -> list[str]:
    """Lines of one file by the same rules, in plain Python."""
    text = content.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    if text == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return [line.strip(WS) for line in re.split(r"\r\n|\r|\n", body)]


@pytest.mark.parametrize("base", BASES)
def test_text_lines_match_a_python_twin(spark, base):
    files = read_table(spark, base, "inbox_files")
    got = sorted((r.file_id, r.line_no, r.line) for r in src.text_lines(files).collect())
    want = sorted((r.file_id, i, line) for r in files.where(F.endswith("path", F.lit(".txt"))).collect()
                  for i, line in enumerate(_lines_twin(bytes(r.content))))
    assert got == want and len(got) > 0


def test_text_stream_takes_files_of_any_age(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / n) for n in ("source", "sink", "ckpt"))
    for wave, days in enumerate((0, 30, 20 * 365)):
        row = [(wave, 0, wave, 1, None, "made-up text")]
        spark.createDataFrame(row, "doc_id long, batch_id long, position int, source_id long, "
                                   "received_at timestamp_ntz, text string").coalesce(1).write.mode("append").parquet(source)
        for name in os.listdir(source):
            path = os.path.join(source, name)
            if days and os.path.getmtime(path) > time.time() - 86_400 and name not in seen:
                os.utime(path, (time.time() - days * 86_400,) * 2)
        seen = set(os.listdir(source))
        jobs.run_text_intake(spark, source, sink, ckpt)
    assert sorted(r.doc_id for r in spark.read.parquet(sink).collect()) == [0, 1, 2]


def test_file_stream_finds_its_files_without_jobs(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"root/{i}").mkdir(parents=True)
        (tmp_path / f"root/{i}/{i}.pdf").write_bytes(b"%PDF-1.4")
    before = spark.conf.get(jobs.LISTING_KEY)
    spark.sparkContext.setJobGroup("finding files", "")
    try:
        for _ in range(2):
            jobs.run_file_intake(spark, f"{tmp_path}/root", f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("finding files")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.conf.get(jobs.LISTING_KEY) == before
    assert sorted(r.path for r in spark.read.parquet(f"{tmp_path}/sink").collect()) == sorted(f"{i}/{i}.pdf" for i in range(40))


def test_file_stream_stores_few_files(spark, tmp_path):
    root, sink = tmp_path / "root", f"{tmp_path}/sink"
    for wave in range(2):
        for i in range(40):
            (root / f"{wave}/{i}").mkdir(parents=True)
            (root / f"{wave}/{i}/{i}.pdf").write_bytes(b"%PDF-1.4")
        jobs.run_file_intake(spark, str(root), sink, f"{tmp_path}/checkpoint")
    stored = spark.read.parquet(sink)
    assert len(stored.inputFiles()) == 2
    assert sorted(r.path for r in stored.collect()) == sorted(f"{w}/{i}/{i}.pdf" for w in range(2) for i in range(40))


def test_file_stream_of_empty_files_stores_an_empty_table(spark, tmp_path):
    (tmp_path / "root").mkdir()
    (tmp_path / "root/zero.pdf").write_bytes(b"")
    jobs.run_file_intake(spark, f"{tmp_path}/root", f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    stored = spark.read.parquet(f"{tmp_path}/sink")
    assert stored.columns == ["path", "length", "format"] and stored.count() == 0


def test_text_stream_survives_restarts(spark, tmp_path):
    source, sink, ckpt = (str(tmp_path / n) for n in ("source", "sink", "ckpt"))
    rows = [(i, i // 3, i % 3, 1, None, t) for i, t in enumerate([" a ", None, "", "b", "\tc", "d"] * 5)]
    df = spark.createDataFrame(rows, "doc_id long, batch_id long, position int, source_id long, "
                                     "received_at timestamp_ntz, text string")
    for wave in range(3):
        df.where(F.col("doc_id") % 3 == wave).write.mode("append").parquet(source)
        jobs.run_text_intake(spark, source, sink, ckpt, max_files=1)
    jobs.run_text_intake(spark, source, sink, ckpt)
    got = sorted((r.doc_id, r.status, r.content) for r in spark.read.parquet(sink).collect())
    from docintake.operators.text import text_outcomes
    want = sorted((r.doc_id, r.status, r.content) for r in text_outcomes(df).collect())
    assert got == want


def test_text_lines_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1, "a.txt", b"x\ny")], "file_id long, path string, content binary")
    plan = src.text_lines(df)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "Python" not in plan and "Exchange" not in plan
