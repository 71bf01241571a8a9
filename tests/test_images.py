import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import SF
from docintake.kernels import png
from docintake.operators import images as ops
from docintake.plans import images as plans
from docintake.sources.tables import read_table


@pytest.fixture(scope="module")
def decoded(spark):
    return {r.file_id: r for r in plans.image_decode(spark, SF).collect()}


def test_decode_matches_the_jvm_image_reader(spark, decoded, tmp_path):
    """Spark's image source (Java ImageIO) is an independent decoder: PNG exact, JPEG within 1."""
    files = read_table(spark, SF, "inbox_files").where(ops.formats.is_image("content")).collect()
    for r in files:
        ext = "png" if bytes(r.content[:8]) == png.SIGNATURE else "jpg"
        (tmp_path / f"{r.file_id}.{ext}").write_bytes(bytes(r.content))
    theirs = spark.read.format("image").option("dropInvalid", "true").load(str(tmp_path)).select("image.*").collect()
    checked = 0
    for t in theirs:
        fid = int(os.path.basename(t.origin).split(".")[0])
        mine = decoded[fid]
        assert mine.status == "ok"
        c = t.nChannels
        ref = np.frombuffer(t.data, np.uint8).reshape(t.height, t.width, c)
        ref = ref[:, :, [2, 1, 0, 3][:c]] if c >= 3 else ref
        got = np.frombuffer(mine.image.data, np.uint8).reshape(mine.image.height, mine.image.width, -1)
        if got.shape[2] == 1 and c == 3:
            got = np.repeat(got, 3, axis=2)
        tol = 0 if t.origin.endswith(".png") else 1
        assert np.abs(got.astype(int) - ref.astype(int)).max() <= tol
        checked += 1
    assert checked >= 10


def test_grey_and_png_round_trip(spark, decoded):
    for r in plans.image_grayscale(spark, SF).collect():
        src = decoded[r.file_id].image
        px = np.frombuffer(src.data, np.uint8).reshape(src.height, src.width, -1).astype(np.uint32)
        want = px[:, :, 0] if px.shape[2] == 1 else (19595 * px[:, :, 0] + 38470 * px[:, :, 1] + 7471 * px[:, :, 2] + 32768) >> 16
        assert np.array_equal(np.frombuffer(r.image.data, np.uint8).reshape(src.height, src.width), want)
    for r in plans.image_to_png(spark, SF).collect():
        mode, px = png.decode(bytes(r.png))
        assert px.tobytes() == bytes(decoded[r.file_id].image.data) and mode == decoded[r.file_id].image.mode


def test_rotation_permutes_samples(spark, decoded):
    reqs = read_table(spark, SF, "render_requests").select("request_id", "file_id").collect()
    owner = {r.request_id: r.file_id for r in reqs}
    for r in plans.image_rotate(spark, SF).collect():
        src = decoded[owner[r.request_id]].image
        assert sorted(bytes(r.image.data)) == sorted(bytes(src.data))
        if r.degrees in (90, 270):
            assert (r.width, r.height) == (src.height, src.width)


def test_gray_upscale_names_sizes_and_files(spark, decoded):
    out = plans.gray_upscale(spark, SF)
    rows = out.collect()
    assert any(r.zoom > 0 for r in rows) and all(r.status == "error" for r in rows if r.zoom <= 0)
    for r in rows:
        assert r.name.endswith(f"_zoom_{r.zoom}_grigia_scalata.png")
        if r.status == "ok":
            mode, px = png.decode(bytes(r.png))
            assert mode == "L" and px.shape[:2] == (r.height, r.width)
    assert out.where(F.col("status") == "error").count() < len(rows)


def test_equal_pngs_take_their_space_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(plans, "run_path", lambda *_: str(tmp_path / "run"))
    rows = [(1, "a.png", b"same"), (2, "a.png", b"same"), (3, "b.png", b"other"), (4, "c.png", None)]
    df = spark.createDataFrame(rows, "request_id long, name string, png binary")
    stored = plans.store_named_pngs(df, "job", "base")
    assert stored.schema == df.schema and sorted((r.request_id, r.name, r.png) for r in stored.collect()) == rows
    files = {str(f.relative_to(tmp_path / "run/files")): f for f in (tmp_path / "run/files").rglob("*.png")}
    assert {n: f.read_bytes() for n, f in files.items()} == {f"{i}/{n}": b for i, n, b in rows if b}
    assert files["1/a.png"].samefile(files["2/a.png"])
    assert "png: string" in spark.read.parquet(str(tmp_path / "run/table"))._jdf.schema().treeString()


def test_from_samples_rejects_wrong_lengths(spark):
    df = spark.createDataFrame([(1, 2, 2, bytes(12)), (2, 2, 2, bytes(11))], "file_id long, width int, height int, data binary")
    got = {r.file_id: (r.status, r.image) for r in ops.from_samples(df).collect()}
    assert got[1][0] == "ok" and got[1][1].mode == "RGB" and got[2] == ("error", None)


def test_one_python_pass_per_job(spark):
    plan = plans.gray_upscale.__wrapped__ if hasattr(plans.gray_upscale, "__wrapped__") else None
    df = ops.gray_zoom(read_table(spark, SF, "render_requests"), read_table(spark, SF, "inbox_files"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("MapInArrow") == 1 and plan is None


def test_grey_jpeg_is_decoded_as_rgb(spark):
    jvm = spark._jvm
    grey = jvm.java.awt.image.BufferedImage(9, 5, jvm.java.awt.image.BufferedImage.TYPE_BYTE_GRAY)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(grey, "jpg", out)
    mode, px = ops.decode_bytes(bytes(out.toByteArray()))
    assert (mode, px.shape) == ("RGB", (5, 9, 3))
