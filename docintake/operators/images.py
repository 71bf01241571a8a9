"""Image jobs: decode, describe, convert, crop, rotate, resize and encode rasters.

Sizes, boxes and predicates are Catalyst expressions; only pixel buffers go
to Python, inside one ``mapInArrow`` per job that decodes each file once and
runs every pixel step of the job on it before anything leaves the task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docintake.functions import formats, geometry as G
from docintake.kernels import DecodeError, jpeg, png, raster
from docintake.operators.arrow import LastValueCache, map_rows
from docintake.operators.common import broadcast_if_small, join_files_spread, materialize, per_distinct_work, spread
from docintake.schemas import IMAGE

ZOOM_SUFFIX = "_grigia_scalata.png"


# ---------------------------------------------------------------- kernels --
def decode_bytes(content: bytes):
    """(mode, pixels) by signature; DecodeError for anything else."""
    if content[:8] == png.SIGNATURE:
        return png.decode(content)
    if content[:3] == b"\xff\xd8\xff":
        return jpeg.decode(content)
    raise DecodeError("neither PNG nor JPEG")


def image_value(mode: str, pixels) -> dict:
    h, w = pixels.shape[:2]
    return {"width": w, "height": h, "mode": mode, "data": np.ascontiguousarray(pixels).reshape(-1).data}


def _decoded(row: dict, state: dict):
    cache = LastValueCache(state, "decoded")
    return cache.get(row["file_id"], lambda: decode_bytes(row["content"]))


def _k_decode(row, state):
    status, value = _decoded(row, state)
    if status != "ok":
        return [{"file_id": row["file_id"], "status": "error", "image": None}]
    return [{"file_id": row["file_id"], "status": "ok", "image": image_value(*value)}]


def _k_info(row, state):
    c = row["content"]
    fmt = "PNG" if c[:8] == png.SIGNATURE else "JPEG"
    try:
        w, h = png.header(c)[:2] if fmt == "PNG" else jpeg.size(c)
        return [{"file_id": row["file_id"], "format": fmt, "width": w, "height": h, "status": "ok"}]
    except (DecodeError, IndexError, ValueError):
        return [{"file_id": row["file_id"], "format": fmt, "width": None, "height": None, "status": "error"}]


def _k_transform(row, state, op: str):
    """Decode, then one pixel step; undecodable files give no row."""
    status, value = _decoded(row, state)
    if status != "ok":
        return []
    mode, px = value
    fid = row["file_id"]
    if op == "size":
        return [{"file_id": fid, "width": px.shape[1], "height": px.shape[0]}]
    if op == "grey":
        out = raster.grayscale(px)
        return [{"file_id": fid, "width": out.shape[1], "height": out.shape[0], "image": image_value("L", out)}]
    if op == "swap":
        if mode not in ("RGB", "RGBA"):
            return []
        out = raster.swap_channels(px)
        return [{"file_id": fid, "width": out.shape[1], "height": out.shape[0], "image": image_value(mode, out)}]
    if op == "png":
        return [{"file_id": fid, "width": px.shape[1], "height": px.shape[0], "png": png.encode(px, mode)}]
    if op == "rgb":
        rgb = raster.to_rgb(px)
        return [{"file_id": fid, "width": rgb.shape[1], "height": rgb.shape[0],
                 "data": rgb.tobytes()}]
    if op == "modes":
        h, w = px.shape[:2]
        return [
            {"file_id": fid, "mode": m, "bytes_per_pixel": raster.BYTES_PER_PIXEL[m],
             "image": {"width": w, "height": h, "mode": m, "data": raster.convert(px, m)}}
            for m in raster.CONVERT_MODES
        ]
    raise ValueError(op)


def _k_crop(row, state):
    status, value = _decoded(row, state)
    if status != "ok":
        return []
    mode, px = value
    b = row["box"]
    w, h = b["right"] - b["left"], b["bottom"] - b["top"]
    out = {"request_id": row["request_id"], "status": "error", "width": w, "height": h, "image": None}
    if w > 0 and h > 0:
        out["status"] = "ok"
        out["image"] = image_value(mode, raster.crop(px, b["left"], b["top"], b["right"], b["bottom"]))
    return [out]


def _k_upscale(row, state):
    """One (file, zoom) unit: the enlarged raster, or an error row for a zoom below 1."""
    status, value = _decoded(row, state)
    if status != "ok":
        return []
    mode, px = value
    z = row["zoom"]
    out = {"file_id": row["file_id"], "zoom": z, "status": "error", "width": None, "height": None,
           "image": None}
    if z is not None and z > 0:
        big = raster.resize(px, px.shape[1] * z, px.shape[0] * z)
        out.update(status="ok", width=big.shape[1], height=big.shape[0], image=image_value(mode, big))
    return [out]


def _k_rotate(row, state):
    if row["content"][:8] != png.SIGNATURE:
        return []
    status, value = _decoded(row, state)
    if status != "ok":
        return []
    mode, px = value
    out = raster.rotate(px, row["degrees"])
    return [{"request_id": row["request_id"], "degrees": row["degrees"], "width": out.shape[1],
             "height": out.shape[0], "image": image_value(mode, out)}]


def _fit(px, target: int, shrink_only: bool):
    """Resized pixels, or None when the proportional height is 0."""
    h, w = px.shape[:2]
    if shrink_only and w <= target:
        return px
    nw, nh = raster.fit_width_size(w, h, target)
    if nh <= 0 or nw <= 0:
        return None
    return raster.resize(px, nw, nh)


def _k_fit_width(row, state):
    """One (file, width) unit: the fitted raster with and without shrink-only."""
    status, value = _decoded(row, state)
    if status != "ok":
        return
    mode, px = value
    fitted = _fit(px, row["max_width"], False)
    for shrink in (False, True):
        out = px if shrink and px.shape[1] <= row["max_width"] else fitted
        r = {"file_id": row["file_id"], "max_width": row["max_width"], "shrink_only": shrink,
             "status": "error", "width": None, "height": None, "image": None}
        if out is not None:
            r.update(status="ok", width=out.shape[1], height=out.shape[0], image=image_value(mode, out))
        yield r


def _k_fit_width_png(row, state):
    """One (file, width) unit as a named PNG, or an error row."""
    status, value = _decoded(row, state)
    r = {"file_id": row["file_id"], "max_width": row["max_width"], "status": "error", "width": None,
         "height": None, "name": row["name"], "png": None}
    if status == "ok":
        mode, px = value
        out = _fit(px, row["max_width"], False)
        if out is not None:
            r.update(status="ok", width=out.shape[1], height=out.shape[0], png=png.encode(out, mode))
    return [r]


def _k_gray_zoom(row, state):
    """One (file, zoom[, box]) unit: grey first, then enlarge by ``zoom``; a crop box comes before both."""
    status, value = _decoded(row, state)
    z = row["zoom"]
    r = {"file_id": row["file_id"], "zoom": z, "status": "error", "width": None, "height": None,
         "name": row["name"], "png": None}
    box = row.get("box")
    if "box" in row:
        r["box"] = box
    if box is not None:
        r["crop_width"] = box["right"] - box["left"]
        r["crop_height"] = box["bottom"] - box["top"]
    if status != "ok" or z is None or z <= 0:
        return [r]
    _mode, px = value
    if box is not None and (r["crop_width"] <= 0 or r["crop_height"] <= 0):
        return [r]
    src = px if box is None else raster.crop(px, box["left"], box["top"], box["right"], box["bottom"])
    grey = raster.grayscale(src)
    big = raster.resize(grey, grey.shape[1] * z, grey.shape[0] * z)
    r.update(status="ok", width=big.shape[1], height=big.shape[0], png=png.encode(big, "L"))
    return [r]


# ---------------------------------------------------------------- schemas --
def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


L, I, S, B, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BinaryType(), T.BooleanType()
INFO = _schema(("file_id", L), ("format", S), ("width", I), ("height", I), ("status", S))


# -------------------------------------------------------------- operators --
def image_files(files: DataFrame) -> DataFrame:
    """Rows whose bytes carry a PNG or JPEG signature, whatever the name says."""
    return files.where(formats.is_image("content"))


def decode(files: DataFrame) -> DataFrame:
    """file_id, status and the decoded raster of every PNG or JPEG file."""
    return map_rows(spread(image_files(files).select("file_id", "content"), "file_id"), _k_decode,
                    _schema(("file_id", L), ("status", S), ("image", IMAGE)))


def info(files: DataFrame) -> DataFrame:
    """Format by signature and size from the header of every PNG or JPEG file."""
    return map_rows(spread(image_files(files).select("file_id", "content"), "file_id"), _k_info, INFO)


def decoded_sizes(files: DataFrame) -> DataFrame:
    """Width and height of every file that decodes fully."""
    return map_rows(spread(image_files(files).select("file_id", "content"), "file_id"), partial(_k_transform, op="size"),
                    _schema(("file_id", L), ("width", I), ("height", I)))


def flag_oversize(files: DataFrame, limit: int = 2000) -> DataFrame:
    """Decodable images with their size and whether they are wider than ``limit``."""
    return decoded_sizes(files).withColumn("oversize", F.col("width") > F.lit(limit))


def grayscale(files: DataFrame) -> DataFrame:
    return map_rows(spread(image_files(files).select("file_id", "content"), "file_id"), partial(_k_transform, op="grey"),
                    _schema(("file_id", L), ("width", I), ("height", I), ("image", IMAGE)))


def swap_channels(files: DataFrame) -> DataFrame:
    """RGB <-> BGR of decodable colour PNGs."""
    pngs = spread(files.where(formats.is_png("content")).select("file_id", "content"), "file_id")
    return map_rows(pngs, partial(_k_transform, op="swap"),
                    _schema(("file_id", L), ("width", I), ("height", I), ("image", IMAGE)))


def convert_modes(files: DataFrame) -> DataFrame:
    return map_rows(spread(image_files(files).select("file_id", "content"), "file_id"), partial(_k_transform, op="modes"),
                    _schema(("file_id", L), ("mode", S), ("bytes_per_pixel", I), ("image", IMAGE)))


def to_png(files: DataFrame) -> DataFrame:
    return map_rows(spread(image_files(files).select("file_id", "content"), "file_id"), partial(_k_transform, op="png"),
                    _schema(("file_id", L), ("width", I), ("height", I), ("png", B)))


def rgb_samples(files: DataFrame) -> DataFrame:
    """(file_id, width, height, data) of decoded images as RGB samples."""
    return map_rows(spread(image_files(files).select("file_id", "content"), "file_id"), partial(_k_transform, op="rgb"),
                    _schema(("file_id", L), ("width", I), ("height", I), ("data", B)))


def from_samples(samples: DataFrame) -> DataFrame:
    """Raw RGB samples of known size as an image; a wrong byte count is an error.

    Pure Catalyst: the length check and the struct need no Python.
    """
    ok = F.octet_length("data") == F.col("width").cast("long") * F.col("height") * F.lit(3)
    return samples.select(
        "file_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.struct(F.col("width").cast("int").alias("width"), F.col("height").cast("int").alias("height"),
                            F.lit("RGB").alias("mode"), F.col("data").alias("data"))).alias("image"),
    )


def _bodies(files: DataFrame) -> DataFrame:
    """Id, path and bytes of the files that carry a PNG or JPEG signature."""
    return image_files(files).select("file_id", "path", "content")


def with_files(requests: DataFrame, files: DataFrame, work: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Requests joined to the bytes of their files on file_id.

    File bodies are the largest data here, so they move once per (file,
    salt of ``work``) bucket, never once per request, and each task decodes a
    file once for all of its rows (see ``join_files_spread``).  Used by the
    per-request steps (crop, rotate); resize steps go through
    ``per_distinct_work`` instead.
    """
    return join_files_spread(requests, files.select("file_id", "path", "content"), work=work)


def crop(requests: DataFrame, files: DataFrame) -> DataFrame:
    r = requests.where(F.col("region").isNotNull()).select(
        "request_id", "file_id", G.round_box(G.box_from_xywh("region")).alias("box"))
    joined = with_files(r, image_files(files)).select("request_id", "file_id", "content", "box")
    return map_rows(joined, _k_crop, _schema(("request_id", L), ("status", S), ("width", I), ("height", I),
                                             ("image", IMAGE)))


def with_result_bytes(requests: DataFrame, files: DataFrame, pixels: Column) -> DataFrame:
    """Requests with the bytes that their rasters take, about: ``pixels``, of a file's width and height, times 3.

    The size of an image is read from its header; work on a file without one returns nothing large.
    """
    headers = map_rows(image_files(files).select("file_id", "content"), _k_info, INFO)
    sizes = materialize(headers.where("width > 0 and height > 0").groupBy("file_id").agg(
        F.max("width").cast("double").alias("width"), F.max("height").cast("double").alias("height")), "image_sizes")
    return (requests.join(broadcast_if_small(sizes), "file_id", "left")
            .withColumn("result_bytes", F.coalesce((3 * pixels).cast("long"), F.lit(0))).drop("width", "height"))


def upscale(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Each request's distinct zooms, each (file, zoom) enlarged once for as many requests as a task can return."""
    r = requests.select("request_id", "file_id", F.explode(F.array_distinct("zooms")).alias("zoom"))
    r = with_result_bytes(r, files, F.col("width") * F.col("height") * F.greatest("zoom", F.lit(0)) * F.col("zoom"))

    def compute(joined: DataFrame) -> DataFrame:
        return map_rows(joined.select("file_id", "content", "zoom", "asked"), _k_upscale,
                        _schema(("file_id", L), ("zoom", I), ("status", S), ("width", I), ("height", I),
                                ("image", IMAGE)), each="asked")

    return per_distinct_work(r, _bodies(files), ("zoom",), compute).select(
        "request_id", "zoom", "status", "width", "height", "image")


def rotate(requests: DataFrame, files: DataFrame) -> DataFrame:
    r = requests.select("request_id", "file_id", F.col("rotate_degrees").alias("degrees"))
    pngs = files.where(formats.is_png("content"))
    joined = with_files(r, pngs).select("request_id", "file_id", "content", "degrees")
    return map_rows(joined, _k_rotate, _schema(("request_id", L), ("degrees", I), ("width", I), ("height", I),
                                               ("image", IMAGE)))


def fit_width(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Each request's image fitted to its width, with and without shrink-only, once per (file, width)."""
    r = requests.select("request_id", "file_id", "max_width")
    fitted = F.col("max_width") * F.col("max_width") * F.col("height") / F.col("width")
    r = with_result_bytes(r, files, fitted + F.least(fitted, F.col("width") * F.col("height")))

    def compute(joined: DataFrame) -> DataFrame:
        return map_rows(joined.select("file_id", "content", "max_width", "asked"), _k_fit_width,
                        _schema(("file_id", L), ("max_width", I), ("shrink_only", BOOL), ("status", S),
                                ("width", I), ("height", I), ("image", IMAGE)), each="asked")

    return per_distinct_work(r, _bodies(files), ("max_width",), compute).select(
        "request_id", "shrink_only", "status", "width", "height", "image")


def fit_width_png(requests: DataFrame, files: DataFrame, suffix: str = "_ottimizzata.png") -> DataFrame:
    """Resize to each request's width, proportional truncated height, as named PNGs."""
    from docintake.functions import paths
    r = requests.select("request_id", "file_id", "max_width")

    def compute(joined: DataFrame) -> DataFrame:
        named = joined.select("file_id", "content", "max_width", "asked",
                              F.concat(paths.stem("path"), F.lit(suffix)).alias("name"))
        return map_rows(named, _k_fit_width_png,
                        _schema(("file_id", L), ("max_width", I), ("status", S), ("width", I), ("height", I),
                                ("name", S), ("png", B)), each="asked")

    return per_distinct_work(r, _bodies(files), ("max_width",), compute).select(
        "request_id", "status", "width", "height", "name", "png")


def gray_zoom(requests: DataFrame, files: DataFrame, zooms: list[int] | None = None,
              with_box: bool = False) -> DataFrame:
    """Grey, then enlarge, per request and zoom (the request's distinct zooms or ``zooms``).

    A zoom of 0 or less gives an ``error`` row, like an image that does not decode.

    With ``with_box`` the request's region is cropped first (rounded half to
    even, outside black) and only requests with a region take part.
    """
    from docintake.functions import paths
    r = requests
    if with_box:
        r = r.where(F.col("region").isNotNull()).withColumn("box", G.round_box(G.box_from_xywh("region")))
    if zooms is None:
        r = r.withColumn("zoom", F.explode(F.array_distinct("zooms")))
    else:
        r = r.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
    work = ("zoom", "box") if with_box else ("zoom",)
    r = r.select("request_id", "file_id", *work)
    fields = [("file_id", L)] + [(c, r.schema[c].dataType) for c in work] + [("status", S)]
    if with_box:
        fields += [("crop_width", I), ("crop_height", I)]
    fields += [("width", I), ("height", I), ("name", S), ("png", B)]

    def compute(joined: DataFrame) -> DataFrame:
        named = joined.select(
            "file_id", *work, "content", "asked",
            F.concat(paths.stem("path"), F.lit("_zoom_"), F.col("zoom").cast("string"),
                     F.lit(ZOOM_SUFFIX)).alias("name"))
        return map_rows(named, _k_gray_zoom, _schema(*fields), each="asked")

    return per_distinct_work(r, _bodies(files), work, compute).select(
        "request_id", *[n for n, _ in fields if n not in ("file_id", "box")])
