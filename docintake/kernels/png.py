"""PNG decoding and encoding for 8-bit grey, RGB and RGBA images."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from docintake.kernels import DecodeError, Unsupported

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Colour type -> (mode, channels) for the 8-bit types decoded here.
COLOR_TYPES = {0: ("L", 1), 2: ("RGB", 3), 6: ("RGBA", 4)}
MODE_COLOR_TYPE = {"L": 0, "RGB": 2, "RGBA": 6}


def header(data: bytes) -> tuple[int, int, int, int, int]:
    """(width, height, bit depth, colour type, interlace) from the IHDR chunk."""
    if data[:8] != SIGNATURE:
        raise DecodeError("not a PNG")
    if len(data) < 33 or data[12:16] != b"IHDR":
        raise DecodeError("PNG header is cut")
    w, h, depth, ctype, _comp, _filt, interlace = struct.unpack(">IIBBBBB", data[16:29])
    if w == 0 or h == 0:
        raise DecodeError("PNG has no pixels")
    return w, h, depth, ctype, interlace


def _chunks(data: bytes):
    pos = 8
    n = len(data)
    while pos + 8 <= n:
        length = struct.unpack(">I", data[pos:pos + 4])[0]
        ctype = data[pos + 4:pos + 8]
        end = pos + 12 + length
        if end > n:
            raise DecodeError("PNG chunk is cut")
        body = data[pos + 8:pos + 8 + length]
        crc = struct.unpack(">I", data[pos + 8 + length:end])[0]
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise DecodeError(f"bad CRC in {ctype!r}")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


def _paeth_row(line: bytearray, prev: bytes | bytearray, bpp: int) -> bytearray:
    out = bytearray(line)
    for i in range(len(out)):
        a = out[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        p = a + b - c
        pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
        pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
        out[i] = (out[i] + pred) & 0xFF
    return out


def _average_row(line: bytearray, prev: bytes | bytearray, bpp: int) -> bytearray:
    out = bytearray(line)
    for i in range(len(out)):
        a = out[i - bpp] if i >= bpp else 0
        out[i] = (out[i] + ((a + prev[i]) >> 1)) & 0xFF
    return out


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = np.frombuffer(raw, np.uint8).reshape(height, stride + 1)
    kinds = rows[:, 0]
    body = rows[:, 1:]
    if not kinds.any():
        return body.copy()
    if kinds.max() > 4:
        raise DecodeError("unknown PNG filter")
    out = np.empty((height, stride), np.uint8)
    prev = np.zeros(stride, np.uint8)
    for y in range(height):
        kind = kinds[y]
        line = body[y]
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = (np.cumsum(line.reshape(-1, bpp).astype(np.uint32), axis=0) & 0xFF).astype(np.uint8).reshape(-1)
        elif kind == 2:
            cur = line + prev
        elif kind == 3:
            cur = np.frombuffer(_average_row(bytearray(line.tobytes()), prev.tobytes(), bpp), np.uint8)
        else:
            cur = np.frombuffer(_paeth_row(bytearray(line.tobytes()), prev.tobytes(), bpp), np.uint8)
        out[y] = cur
        prev = out[y]
    return out


def decode(data: bytes) -> tuple[str, np.ndarray]:
    """(mode, samples as an H x W x C uint8 array); raises DecodeError for a bad file."""
    w, h, depth, ctype, interlace = header(data)
    if depth != 8 or ctype not in COLOR_TYPES or interlace != 0:
        raise Unsupported(f"PNG depth {depth}, colour type {ctype}, interlace {interlace}")
    mode, channels = COLOR_TYPES[ctype]
    idat = []
    ended = False
    for ctype_, body in _chunks(data):
        if ctype_ == b"IDAT":
            idat.append(body)
        elif ctype_ == b"IEND":
            ended = True
    if not idat:
        raise DecodeError("PNG has no image data")
    stride = w * channels
    try:
        d = zlib.decompressobj()
        raw = d.decompress(b"".join(idat), (stride + 1) * h + 1)
    except zlib.error as exc:
        raise DecodeError(f"PNG data is corrupt: {exc}") from None
    if len(raw) != (stride + 1) * h or not (d.eof or ended):
        raise DecodeError("PNG data is cut")
    pixels = _unfilter(raw, h, stride, channels)
    return mode, pixels.reshape(h, w, channels)


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF)


# Samples that are filtered at once, so that they stay in the processor's cache.
FILTER_SAMPLES = 1 << 17


def _filtered(flat: np.ndarray, channels: int) -> np.ndarray:
    """Rows as differences to the left pixel (filter 1) or to the row above (2), whichever are smaller."""
    h, n = flat.shape
    rows = np.empty((h, n + 1), np.uint8)
    step = max(1, FILTER_SAMPLES // n)
    for y in range(0, h, step):
        part = flat[y:y + step]
        left = part.copy()
        left[:, channels:] -= part[:, :-channels]
        above = part.copy()
        above[1:] -= part[:-1]
        if y:
            above[0] -= flat[y - 1]
        sizes = [np.minimum(d, 0 - d).sum(1, dtype=np.int64) for d in (left, above)]
        up = sizes[1] <= sizes[0]
        rows[y:y + step, 0] = np.where(up, 2, 1)
        rows[y:y + step, 1:] = left
        rows[y:y + step, 1:][up] = above[up]
    return rows


def encode(pixels: np.ndarray, mode: str) -> bytes:
    """PNG file bytes of an H x W x C uint8 array.

    Each row is stored as differences to its left or upper neighbours, which
    turns the smooth gradients of resized images into small values.  The
    differences of enlarged rows also repeat from row to row; deflate at level
    5 finds that, which halves the files of run-length matching alone.
    """
    if pixels.ndim == 2:
        pixels = pixels[:, :, None]
    h, w, c = pixels.shape
    ihdr = struct.pack(">IIBBBBB", w, h, 8, MODE_COLOR_TYPE[mode], 0, 0, 0)
    rows = _filtered(np.ascontiguousarray(pixels, np.uint8).reshape(h, w * c), c)
    deflate = zlib.compressobj(5, zlib.DEFLATED, 15, 9)
    body = deflate.compress(memoryview(rows).cast("B")) + deflate.flush()
    return SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", body) + _chunk(b"IEND", b"")
