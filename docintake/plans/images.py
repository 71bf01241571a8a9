"""Image jobs over the delivered files and the render requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions import formats
from docintake.operators import images as ops
from docintake.operators.common import materialize_to
from docintake.session import run_path
from docintake.sources.image_files import keep_bytes, kept_bytes, name_kept, write_files
from docintake.sources.tables import read_table


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inbox_files")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "render_requests")


def store_named_pngs(df: DataFrame, job: str, base: str, keys: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Store a job's result once, with its ``ok`` PNGs as named files, and return the stored result.

    Names repeat across requests (one file asked for twice) and across the
    pages of one request, so files go to folders named after ``keys``.  Equal
    PNGs take their space once, whatever number of requests they answer; the
    stored table only refers to them.
    """
    spark = df.sparkSession
    out = run_path(spark, job, base)
    kept = f"{out}/contents"
    stored = materialize_to(keep_bytes(df, kept, "png"), f"{out}/table")
    files = stored.where(F.col("png").isNotNull()).select(
        F.concat_ws("/", *[F.col(k).cast("string") for k in keys], F.col("name")).alias("name"), "png")
    name_kept(files, kept, f"{out}/files", "name", "png")
    return kept_bytes(stored, kept, "png")


def image_decode(spark: SparkSession, base: str) -> DataFrame:
    """Raster of every delivered PNG and JPEG, or a failure row."""
    return ops.decode(_files(spark, base))


def image_info(spark: SparkSession, base: str) -> DataFrame:
    """Format and header size of every delivered PNG and JPEG."""
    return ops.info(_files(spark, base))


def flag_oversize(spark: SparkSession, base: str) -> DataFrame:
    """Decodable images wider than 2000 pixels flagged."""
    return ops.flag_oversize(_files(spark, base))


def image_grayscale(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable image in 8-bit grey."""
    return ops.grayscale(_files(spark, base))


def image_convert_mode(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable image in each of the modes L, RGB, RGBA, CMYK, YCbCr, I and F."""
    return ops.convert_modes(_files(spark, base))


def image_swap_channels(spark: SparkSession, base: str) -> DataFrame:
    """First and third channel of every decodable colour PNG exchanged."""
    return ops.swap_channels(_files(spark, base))


def image_to_png(spark: SparkSession, base: str) -> DataFrame:
    """Every decodable image encoded as PNG."""
    return ops.to_png(_files(spark, base))


def image_crop(spark: SparkSession, base: str) -> DataFrame:
    """Each requested region cut out of its decodable image."""
    return ops.crop(_requests(spark, base), _files(spark, base))


def image_upscale(spark: SparkSession, base: str) -> DataFrame:
    """Each decodable requested image enlarged by each distinct zoom."""
    return ops.upscale(_requests(spark, base), _files(spark, base))


def image_rotate(spark: SparkSession, base: str) -> DataFrame:
    """Each requested decodable PNG turned counter-clockwise by the requested degrees."""
    return ops.rotate(_requests(spark, base), _files(spark, base))


def image_fit_width(spark: SparkSession, base: str) -> DataFrame:
    """Each requested image fitted to the request's width, with and without shrink-only."""
    return ops.fit_width(_requests(spark, base), _files(spark, base))


def gray_upscale(spark: SparkSession, base: str) -> DataFrame:
    """Grey, then enlarged by each positive zoom, named and written as PNG files."""
    result = ops.gray_zoom(_requests(spark, base), _files(spark, base))
    return store_named_pngs(result, "gray_upscale", base).select(
        "request_id", "zoom", "status", "width", "height", "name", "png")


def crop_enhance(spark: SparkSession, base: str) -> DataFrame:
    """Each requested region cropped, greyed and enlarged at zooms 2 and 16, written as PNG files."""
    result = ops.gray_zoom(_requests(spark, base), _files(spark, base), zooms=[2, 16], with_box=True)
    return store_named_pngs(result, "crop_enhance", base).select(
        "request_id", "zoom", "status", "crop_width", "crop_height", "width", "height", "name", "png")


def fit_width_resize(spark: SparkSession, base: str) -> DataFrame:
    """Each requested image resized to the request's width, written as a named PNG file."""
    result = ops.fit_width_png(_requests(spark, base), _files(spark, base))
    return store_named_pngs(result, "fit_width_resize", base).select(
        "request_id", "status", "width", "height", "name", "png")


def write_images(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered PNG written unchanged to ``<file_id>.png``, once per name."""
    files = _files(spark, base).where(formats.is_png("content")).select(
        F.concat(F.col("file_id").cast("string"), F.lit(".png")).alias("name"), F.col("content").alias("data"))
    out = f"{run_path(spark, 'write_images', base)}/out"
    return write_files(files, out)
