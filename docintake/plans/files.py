"""File bookkeeping jobs over the delivered files table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions import paths
from docintake.operators import files as ops
from docintake.sources.tables import read_table


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inbox_files")


def count_files(spark: SparkSession, base: str) -> DataFrame:
    """Files and bytes per source and lower-cased extension, plus the grand total."""
    return ops.count_files(_files(spark, base)).select("source_id", "extension", "files", "bytes")


def number_documents(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free 0-based position of each distinct path in code point order."""
    return ops.number_paths(_files(spark, base))


def union_listings(spark: SparkSession, base: str) -> DataFrame:
    """The PDF, JPEG and PNG listings concatenated, duplicates kept."""
    files = _files(spark, base)
    return ops.union_listings(
        ops.listing(files, "pdf", ".pdf"),
        ops.listing(files, "jpeg", ".jpg", ".jpeg"),
        ops.listing(files, "png", ".png"),
    )


def path_join(spark: SparkSession, base: str, folder: str = "./out") -> DataFrame:
    """Output path of each file: folder, then ``src{source_id}``, then the file name."""
    f = _files(spark, base)
    return f.select(
        "file_id",
        paths.path_join(F.lit(folder), F.concat(F.lit("src"), F.col("source_id").cast("string")),
                        paths.file_name("path")).alias("joined"),
    )


def path_parts(spark: SparkSession, base: str) -> DataFrame:
    """Name, stem and suffix of every delivered path."""
    return _files(spark, base).select(
        "file_id",
        paths.file_name("path").alias("name"),
        paths.stem("path").alias("stem"),
        paths.suffix("path").alias("suffix"),
    )


def filter_extensions(spark: SparkSession, base: str) -> DataFrame:
    """Files whose extension is in the allowed set."""
    return ops.filter_extensions(_files(spark, base), read_table(spark, base, "allowed_extensions"))


def duplicate_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Contents shared by two or more delivered files."""
    return ops.duplicate_contents(_files(spark, base)).select("digest", "copies", "paths", "first_file_id")


def redelivered_paths(spark: SparkSession, base: str) -> DataFrame:
    """Paths delivered more than once, with first and last delivery and whether bytes changed."""
    return ops.redelivered(_files(spark, base))


def format_mismatch_files(spark: SparkSession, base: str) -> DataFrame:
    """Files whose bytes are of another format than their extension says."""
    return ops.format_mismatches(_files(spark, base))


_NAME = "regexp_extract(path, '[^/]*$')"
_EXT = f"regexp_extract({_NAME}, '^.+\\.([^.]+)$', 1)"
_SUFFIX = f"regexp_extract({_NAME}, '^.+(\\.[^.]+)$', 1)"

FILE_COUNTS_SQL = f"""
SELECT source_id, lower({_EXT}) AS extension, count(*) AS files, sum(length) AS bytes
FROM inbox_files GROUP BY GROUPING SETS ((source_id, lower({_EXT})), ())
"""

PATH_POSITIONS_SQL = """
SELECT path, row_number() OVER (ORDER BY path COLLATE "binary") - 1 AS position
FROM (SELECT DISTINCT path FROM inbox_files)
"""

LISTINGS_SQL = """
SELECT file_id, path, 'pdf' AS listing FROM inbox_files WHERE suffix(path, '.pdf')
UNION ALL SELECT file_id, path, 'jpeg' FROM inbox_files WHERE suffix(path, '.jpg') OR suffix(path, '.jpeg')
UNION ALL SELECT file_id, path, 'png' FROM inbox_files WHERE suffix(path, '.png')
"""

JOINED_PATHS_SQL = f"SELECT file_id, 'out/src' || source_id || '/' || {_NAME} AS joined FROM inbox_files"

PATH_PARTS_SQL = f"""
SELECT file_id, {_NAME} AS name,
       {_NAME}[1:length({_NAME}) - length({_SUFFIX})] AS stem, {_SUFFIX} AS suffix
FROM inbox_files
"""

ALLOWED_FILES_SQL = f"""
SELECT file_id, path, {_EXT} AS extension FROM inbox_files
WHERE {_EXT} IN (SELECT extension FROM allowed_extensions)
"""

DUPLICATE_CONTENTS_SQL = """
SELECT sha256(content) AS digest, count(*) AS copies, count(DISTINCT path) AS paths,
       min(file_id) AS first_file_id
FROM inbox_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2
"""

REDELIVERED_PATHS_SQL = """
SELECT path, count(*) AS deliveries, min(modification_time) AS first_time,
       max(modification_time) AS last_time,
       arg_max(file_id, (modification_time, file_id)) AS latest_file_id,
       count(DISTINCT content) > 1 AS changed
FROM inbox_files GROUP BY path HAVING count(*) >= 2
"""

_DETECTED = """CASE WHEN content[1:5] = '\\x25PDF-'::BLOB THEN 'pdf'
     WHEN content[1:8] = '\\x89PNG\\x0D\\x0A\\x1A\\x0A'::BLOB THEN 'png'
     WHEN content[1:3] = '\\xFF\\xD8\\xFF'::BLOB THEN 'jpeg' ELSE 'unknown' END"""
_DECLARED = f"""CASE lower({_EXT}) WHEN 'pdf' THEN 'pdf' WHEN 'png' THEN 'png'
     WHEN 'jpg' THEN 'jpeg' WHEN 'jpeg' THEN 'jpeg' ELSE 'other' END"""

FORMAT_MISMATCHES_SQL = f"""
SELECT file_id, path, declared, detected FROM (
  SELECT file_id, path, {_DECLARED} AS declared, {_DETECTED} AS detected FROM inbox_files)
WHERE declared <> 'other' AND declared <> detected
"""
