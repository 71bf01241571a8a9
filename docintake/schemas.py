"""Fixed schemas of the intake tables and of the values the operators emit."""

from pyspark.sql import types as T

INBOX_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("declared_dpi", T.IntegerType()),
])

TEXT_BATCHES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

DOC_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("vat_id", T.StringType()),
    T.StructField("total", T.StringType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

BOX = T.StructType([
    T.StructField("left", T.DoubleType()),
    T.StructField("top", T.DoubleType()),
    T.StructField("right", T.DoubleType()),
    T.StructField("bottom", T.DoubleType()),
])

REGION = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("w", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
])

RENDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("page_index", T.IntegerType()),
    T.StructField("zooms", T.ArrayType(T.IntegerType())),
    T.StructField("dpi", T.IntegerType()),
    T.StructField("clip", BOX),
    T.StructField("region", REGION),
    T.StructField("base_dpi", T.IntegerType()),
    T.StructField("rotate_degrees", T.IntegerType()),
    T.StructField("max_width", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

API_ATTEMPTS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("attempted_at", T.TimestampNTZType()),
    T.StructField("response", T.StringType()),
    T.StructField("failure", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("replied_at", T.TimestampNTZType()),
    T.StructField("reply", T.StringType()),
])

TYPE_ROUTES = T.StructType([
    T.StructField("doc_type", T.StringType()),
    T.StructField("route", T.StringType()),
])

ALLOWED_EXTENSIONS = T.StructType([
    T.StructField("extension", T.StringType()),
])

PAGE_SCANS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("scanned_at", T.TimestampNTZType()),
    T.StructField("image", T.BinaryType()),
])

TYPE_GLYPHS = T.StructType([
    T.StructField("character", T.StringType()),
    T.StructField("dots", T.ArrayType(T.IntegerType())),
])

TABLES = {
    "inbox_files": INBOX_FILES,
    "text_batches": TEXT_BATCHES,
    "doc_records": DOC_RECORDS,
    "render_requests": RENDER_REQUESTS,
    "api_attempts": API_ATTEMPTS,
    "model_replies": MODEL_REPLIES,
    "type_routes": TYPE_ROUTES,
    "allowed_extensions": ALLOWED_EXTENSIONS,
    "page_scans": PAGE_SCANS,
    "type_glyphs": TYPE_GLYPHS,
}

# A decoded raster: row-major samples from the top left, channels interleaved.
IMAGE = T.StructType([
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("mode", T.StringType()),
    T.StructField("data", T.BinaryType()),
])
