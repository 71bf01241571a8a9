"""Render request arithmetic: zoom sweeps, resolutions, boxes and output names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions import geometry as G
from docintake.operators.common import number_rows
from docintake.sources.tables import read_table


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "render_requests")


def sweep(df: DataFrame, values_col: str, name: str, slot: str = "slot") -> DataFrame:
    """One variant row per element of an array parameter, with its 0-based slot.

    A generator, not a join: each input row expands in place, with no shuffle.
    """
    return df.select("*", F.posexplode(values_col).alias(slot, name))


def sweep_parameters(spark: SparkSession, base: str) -> DataFrame:
    """One row per render request and listed zoom, duplicates and zero kept."""
    return sweep(_requests(spark, base).select("request_id", "zooms"), "zooms", "zoom").select(
        "request_id", F.col("slot").cast("int").alias("slot"), "zoom"
    )


def zoom_to_dpi(spark: SparkSession, base: str) -> DataFrame:
    """Resolution of each distinct zoom of each request."""
    r = _requests(spark, base).select("request_id", F.explode(F.array_distinct("zooms")).alias("zoom"))
    return r.select("request_id", "zoom", G.zoom_to_dpi("zoom").cast("int").alias("dpi"))


def box_from_xywh(spark: SparkSession, base: str) -> DataFrame:
    """Corner box of each request's origin-and-size region."""
    r = _requests(spark, base).where(F.col("region").isNotNull())
    return r.select("request_id", G.box_from_xywh("region").alias("box"))


def scale_box(spark: SparkSession, base: str) -> DataFrame:
    """Each request's region box moved from its base DPI to its DPI."""
    r = _requests(spark, base).where(F.col("region").isNotNull() & F.col("dpi").isNotNull())
    return r.select("request_id", G.scale_box(G.box_from_xywh("region"), "dpi", "base_dpi").alias("box"))


def output_name(spark: SparkSession, base: str) -> DataFrame:
    """``docNN_pagM.png`` names: request position by request_id, page from 1."""
    requests = _requests(spark, base)
    numbered = number_rows(requests, "request_id", "doc", start=1)
    r = requests.where(F.col("page_index").isNotNull()).select("request_id", "page_index")
    return r.join(numbered, "request_id").select(
        "request_id", G.output_name("doc", F.col("page_index") + 1).alias("name")
    )


SWEEP_SQL = """
SELECT request_id, CAST(i - 1 AS INTEGER) AS slot, zooms[i] AS zoom
FROM render_requests, range(1, len(zooms) + 1) t(i)
"""

ZOOM_DPI_SQL = """
SELECT DISTINCT request_id, z AS zoom, 72 * z AS dpi FROM (SELECT request_id, unnest(zooms) AS z FROM render_requests)
"""

CORNER_BOX_SQL = """
SELECT request_id, {'left': region.x, 'top': region.y, 'right': region.x + region.w,
                    'bottom': region.y + region.h} AS box
FROM render_requests WHERE region IS NOT NULL
"""

SCALED_BOX_SQL = """
SELECT request_id, {'left': region.x * dpi / base_dpi, 'top': region.y * dpi / base_dpi,
                    'right': (region.x + region.w) * dpi / base_dpi,
                    'bottom': (region.y + region.h) * dpi / base_dpi} AS box
FROM render_requests WHERE region IS NOT NULL AND dpi IS NOT NULL
"""

OUTPUT_NAMES_SQL = """
SELECT request_id, printf('doc%02d_pag%d.png', doc, page_index + 1) AS name
FROM (SELECT request_id, page_index, row_number() OVER (ORDER BY request_id) AS doc FROM render_requests)
WHERE page_index IS NOT NULL
"""
