import math
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docintake.kernels import DecodeError, jpeg, png, raster


def _png_with_filters(px: np.ndarray, ctype: int) -> bytes:
    """PNG whose rows cycle through filters 0-4, filtered by a plain reference loop."""
    h, w, c = px.shape
    raw = bytearray()
    prev = [0] * (w * c)
    for y in range(h):
        line = px[y].reshape(-1).tolist()
        kind = y % 5
        out = []
        for i, v in enumerate(line):
            a = line[i - c] if i >= c else 0
            b = prev[i]
            cc = prev[i - c] if i >= c else 0
            if kind == 0:
                pred = 0
            elif kind == 1:
                pred = a
            elif kind == 2:
                pred = b
            elif kind == 3:
                pred = (a + b) // 2
            else:
                p = a + b - cc
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - cc)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else cc)
            out.append((v - pred) % 256)
        raw += bytes([kind] + out)
        prev = line

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)

    return (png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("c,ctype,mode", [(1, 0, "L"), (3, 2, "RGB"), (4, 6, "RGBA")])
def test_png_all_filters(c, ctype, mode):
    px = np.random.default_rng(c).integers(0, 256, (11, 7, c), dtype=np.uint8)
    m, out = png.decode(_png_with_filters(px, ctype))
    assert m == mode and np.array_equal(out, px)


@settings(max_examples=25, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9), st.sampled_from(["L", "RGB", "RGBA"]), st.integers(0, 99))
def test_png_round_trip(w, h, mode, seed):
    px = np.random.default_rng(seed).integers(0, 256, (h, w, raster.MODE_CHANNELS[mode]), dtype=np.uint8)
    m, out = png.decode(png.encode(px, mode))
    assert m == mode and np.array_equal(out, px)


def test_png_of_an_enlarged_image_is_small():
    px = np.random.default_rng(1).integers(0, 256, (30, 40, 1), np.uint8)
    big = raster.resize(px, 640, 480)
    data = png.encode(big, "L")
    assert np.array_equal(png.decode(data)[1].reshape(big.shape), big)
    assert len(data) < 0.4 * big.size


def test_png_cut_or_junk_is_an_error():
    data = png.encode(np.zeros((4, 4, 3), np.uint8), "RGB")
    for bad in (data[:40], data[:20], b"\x89PNG\r\n\x1a\n" + b"\x00" * 30):
        with pytest.raises(DecodeError):
            png.decode(bad)


def test_grey_of_pure_colours():
    px = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]]], np.uint8)
    assert raster.luma(px).tolist() == [[76, 150, 29, 255]]


@settings(max_examples=25, deadline=None)
@given(st.integers(1, 8), st.integers(1, 8), st.integers(1, 4), st.integers(0, 99))
def test_rotation_and_swap_laws(w, h, c, seed):
    px = np.random.default_rng(seed).integers(0, 256, (h, w, c), dtype=np.uint8)
    r = px
    for _ in range(4):
        r = raster.rotate(r, 90)
    assert np.array_equal(r, px)
    q = raster.rotate(px, 90)
    assert q.shape[:2] == (w, h) and q[0, 0].tolist() == px[0, w - 1].tolist()
    if c >= 3:
        assert np.array_equal(raster.swap_channels(raster.swap_channels(px)), px)


def test_crop_fills_outside_with_zero():
    px = np.full((4, 4, 3), 9, np.uint8)
    out = raster.crop(px, -1, 2, 3, 6)
    assert out.shape == (4, 4, 3) and out[:, 0].max() == 0 and out[2:, :].max() == 0 and out[0, 1, 0] == 9
    assert raster.round_half_even(208.5) == 208 and raster.round_half_even(2.5) == 2


def test_fit_width_sizes():
    assert raster.fit_width_size(4000, 3000, 2000) == (2000, 1500)
    assert raster.fit_width_size(1000, 500, 2000) == (2000, 1000)
    assert raster.fit_width_size(2105, 2105, 2000) == (2000, 1999)
    assert raster.fit_width_size(5000, 1, 2000) == (2000, 0)


def _keys(x):
    a = -0.5
    x = abs(x)
    return ((a + 2) * x - (a + 3)) * x * x + 1 if x < 1 else ((((x - 5) * x + 8) * x - 4) * a if x < 2 else 0.0)


def _direct(src, n):
    """Float bicubic along axis 0, dropping outside taps and renormalising."""
    m = src.shape[0]
    scale = m / n
    fs = max(scale, 1.0)
    out = np.zeros((n,) + src.shape[1:])
    for i in range(n):
        c = (i + 0.5) * scale
        lo, hi = max(int(c - 2 * fs + 0.5), 0), min(int(c + 2 * fs + 0.5), m)
        w = np.array([_keys((j - c + 0.5) / fs) for j in range(lo, hi)])
        w /= w.sum()
        out[i] = np.tensordot(w, src[lo:hi].astype(float), 1)
    return out


@pytest.mark.parametrize("h,w,H,W", [(5, 7, 15, 21), (20, 9, 7, 4), (3, 40, 3, 17), (6, 6, 96, 96)])
def test_resize_is_within_one_of_direct_bicubic(h, w, H, W):
    px = np.random.default_rng(h * w).integers(0, 256, (h, w, 1), dtype=np.uint8)
    got = raster.resize(px, W, H)
    step = _direct(px.transpose(1, 0, 2), W).transpose(1, 0, 2) if W != w else px.astype(float)
    want = np.clip(np.floor(_direct(step, H) + 0.5) if H != h else np.floor(step + 0.5), 0, 255)
    assert got.shape == (H, W, 1) and np.abs(got.astype(float) - want).max() <= 1


def test_flat_stays_flat():
    px = np.full((13, 17, 3), 201, np.uint8)
    assert np.unique(raster.resize(px, 100, 7)).tolist() == [201]


def test_modes():
    px = np.array([[[255, 0, 0], [10, 20, 30]]], np.uint8)
    assert raster.convert(px, "CMYK") == bytes([0, 255, 255, 0, 245, 235, 225, 0])
    assert raster.convert(px, "RGBA") == bytes([255, 0, 0, 255, 10, 20, 30, 255])
    assert np.frombuffer(raster.convert(px, "I"), "<i4").tolist() == [76, 18]
    assert np.frombuffer(raster.convert(px, "F"), "<f4").tolist() == [76.0, 18.0]
    ycc = raster.convert(px, "YCbCr")
    assert abs(ycc[0] - 76) <= 1 and abs(ycc[1] - 85) <= 1 and abs(ycc[2] - 255) <= 1
    assert math.isclose(len(raster.convert(px, "L")), 2)


def test_jpeg_header_and_junk():
    with pytest.raises(DecodeError):
        jpeg.decode(b"\xff\xd8\xff\xe0\x00\x10JFIF")
    with pytest.raises(DecodeError):
        jpeg.size(b"\xff\xd8\xff")
