"""Pixel arithmetic on H x W x C uint8 arrays: grey, modes, crop, rotate, resize.

Resizing is separable bicubic convolution (Keys kernel, a = -0.5).  When
shrinking, the kernel is widened by the scale factor so that every source
pixel contributes; taps falling outside the image are dropped and the
remaining weights renormalised, so a flat image stays flat.
"""

from __future__ import annotations

import math

import numpy as np

from docintake.kernels import DecodeError

BYTES_PER_PIXEL = {"L": 1, "RGB": 3, "RGBA": 4, "CMYK": 4, "YCbCr": 3, "I": 4, "F": 4}
CONVERT_MODES = ("L", "RGB", "RGBA", "CMYK", "YCbCr", "I", "F")
MODE_CHANNELS = {"L": 1, "RGB": 3, "RGBA": 4}


def from_bytes(width: int, height: int, mode: str, data: bytes) -> np.ndarray:
    c = MODE_CHANNELS[mode]
    if len(data) != width * height * c:
        raise DecodeError("sample bytes do not match the image size")
    return np.frombuffer(data, np.uint8).reshape(height, width, c)


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Grey becomes three equal channels; alpha is dropped."""
    c = pixels.shape[2]
    if c == 1:
        return np.repeat(pixels, 3, axis=2)
    return pixels[:, :, :3]


def luma(pixels: np.ndarray) -> np.ndarray:
    """ITU-R BT.601 luma in integers: (19595 R + 38470 G + 7471 B + 32768) >> 16; grey unchanged."""
    if pixels.shape[2] == 1:
        return pixels[:, :, 0]
    p = pixels.astype(np.uint32)
    return ((19595 * p[:, :, 0] + 38470 * p[:, :, 1] + 7471 * p[:, :, 2] + 32768) >> 16).astype(np.uint8)


def grayscale(pixels: np.ndarray) -> np.ndarray:
    return luma(pixels)[:, :, None]


def convert(pixels: np.ndarray, mode: str) -> bytes:
    """Samples of ``pixels`` converted to ``mode``, as bytes (I and F little-endian)."""
    rgb = to_rgb(pixels)
    if mode == "L":
        return luma(pixels).tobytes()
    if mode == "RGB":
        return np.ascontiguousarray(rgb).tobytes()
    if mode == "RGBA":
        a = np.full(rgb.shape[:2] + (1,), 255, np.uint8)
        return np.concatenate([rgb, a], axis=2).tobytes()
    if mode == "CMYK":
        k = np.zeros(rgb.shape[:2] + (1,), np.uint8)
        return np.concatenate([255 - rgb, k], axis=2).tobytes()
    if mode == "YCbCr":
        f = rgb.astype(np.float64)
        r, g, b = f[:, :, 0], f[:, :, 1], f[:, :, 2]
        y = 0.299 * r + 0.587 * g + 0.114 * b
        cb = 128.0 - 0.168736 * r - 0.331264 * g + 0.5 * b
        cr = 128.0 + 0.5 * r - 0.418688 * g - 0.081312 * b
        out = np.clip(np.floor(np.stack([y, cb, cr], axis=2) + 0.5), 0, 255).astype(np.uint8)
        return out.tobytes()
    if mode == "I":
        return luma(pixels).astype("<i4").tobytes()
    if mode == "F":
        return luma(pixels).astype("<f4").tobytes()
    raise ValueError(f"unknown mode {mode}")


def swap_channels(pixels: np.ndarray) -> np.ndarray:
    """Exchange channels 0 and 2 (RGB <-> BGR); alpha stays."""
    out = pixels.copy()
    out[:, :, 0] = pixels[:, :, 2]
    out[:, :, 2] = pixels[:, :, 0]
    return out


def rotate(pixels: np.ndarray, degrees: int) -> np.ndarray:
    """Counter-clockwise quarter turns; at 90 output (r, c) is source (c, W - 1 - r)."""
    if degrees % 90:
        raise ValueError("rotation must be a multiple of 90 degrees")
    return np.ascontiguousarray(np.rot90(pixels, (degrees // 90) % 4, axes=(0, 1)))


def round_half_even(v: float) -> int:
    return int(round(v))


def crop(pixels: np.ndarray, left: int, top: int, right: int, bottom: int) -> np.ndarray:
    """Cut [left, right) x [top, bottom); area outside the source is zero."""
    h, w, c = pixels.shape
    out = np.zeros((bottom - top, right - left, c), np.uint8)
    x0, x1 = max(left, 0), min(right, w)
    y0, y1 = max(top, 0), min(bottom, h)
    if x0 < x1 and y0 < y1:
        out[y0 - top:y1 - top, x0 - left:x1 - left] = pixels[y0:y1, x0:x1]
    return out


def _bicubic(x: np.ndarray) -> np.ndarray:
    a = -0.5
    x = np.abs(x)
    return np.where(
        x < 1.0,
        ((a + 2.0) * x - (a + 3.0)) * x * x + 1.0,
        np.where(x < 2.0, (((x - 5.0) * x + 8.0) * x - 4.0) * a, 0.0),
    )


def _coefficients(in_size: int, out_size: int):
    """Tap index and normalised weight of each output sample (zero weight for unused taps)."""
    scale = in_size / out_size
    filterscale = max(scale, 1.0)
    support = 2.0 * filterscale
    ksize = int(math.ceil(support)) * 2 + 1
    centers = (np.arange(out_size) + 0.5) * scale
    xmin = np.maximum((centers - support + 0.5).astype(np.int64), 0)
    xmax = np.minimum((centers + support + 0.5).astype(np.int64), in_size) - xmin
    taps = np.arange(ksize)
    w = _bicubic((taps[None, :] + xmin[:, None] - centers[:, None] + 0.5) / filterscale)
    w = np.where(taps[None, :] < xmax[:, None], w, 0.0)
    total = w.sum(axis=1, keepdims=True)
    w = np.where(total != 0, w / np.where(total == 0, 1, total), 0.0)
    idx = np.minimum(xmin[:, None] + taps[None, :], in_size - 1)
    return idx, w


def _taps(in_size: int, out_size: int):
    """:func:`_coefficients` cut to the taps that carry weight somewhere, weights in float32."""
    idx, w = _coefficients(in_size, out_size)
    live = np.nonzero((w != 0).any(axis=0))[0]
    k = int(live[-1]) + 1 if live.size else 1
    return idx[:, :k], w[:, :k].astype(np.float32)


def _pass0(src: np.ndarray, out_size: int, final: bool = False, block_bytes: int = 1 << 20) -> np.ndarray:
    """Resample ``src`` (N x M x C) along axis 0 to ``out_size`` rows, in float32.

    float32 keeps each sample within a few ten-thousandths of the exact value,
    far inside the rounding of the final 8-bit result, at half the cost.

    Each output row is the weighted sum of a few input rows (4 when
    enlarging, about 4 x the scale when shrinking), so the pass is one
    gather, multiply and add per tap over a block of output rows small enough
    to stay in cache.  Only a ``final`` pass rounds and clamps, block by block,
    so no full-size float copy of the output exists.
    """
    idx, wts = _taps(src.shape[0], out_size)
    flat = src.reshape(src.shape[0], -1)
    m = flat.shape[1]
    out = np.empty((out_size, m), np.uint8 if final else np.float32)
    step = max(1, block_bytes // (4 * max(m, 1)))
    acc = np.empty((step, m), np.float32)
    tmp = np.empty((step, m), np.float32)
    for a in range(0, out_size, step):
        b = min(out_size, a + step)
        s_acc, s_tmp = acc[: b - a], tmp[: b - a]
        np.multiply(flat[idx[a:b, 0]], wts[a:b, 0, None], out=s_acc, casting="unsafe")
        for t in range(1, idx.shape[1]):
            np.multiply(flat[idx[a:b, t]], wts[a:b, t, None], out=s_tmp, casting="unsafe")
            s_acc += s_tmp
        if final:
            # Clamped to 0..255, the cast to uint8 truncates, which is floor(x + 0.5).
            s_acc += np.float32(0.5)
            np.clip(s_acc, 0, 255, out=s_acc)
        out[a:b] = s_acc
    return out.reshape((out_size,) + src.shape[1:])


def resize(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    """Bicubic resize to width x height, each channel on its own.

    The separable passes run in floating point; samples are rounded and clamped to
    0..255 once, at the end, so the result is the exact bicubic value.
    """
    if width <= 0 or height <= 0:
        raise ValueError("target size must be positive")
    h, w, _c = pixels.shape
    if width == w and height == h:
        return np.ascontiguousarray(pixels)
    out = pixels
    if width != w:
        out = _pass0(np.ascontiguousarray(out.transpose(1, 0, 2)), width, final=height == h).transpose(1, 0, 2)
    if height != h:
        out = _pass0(np.ascontiguousarray(out), height, final=True)
    return np.ascontiguousarray(out)


def fit_width_size(width: int, height: int, target: int) -> tuple[int, int]:
    """(target, floor(height * (target / width))) in doubles, dividing first."""
    return target, int(math.floor(height * (target / width)))


