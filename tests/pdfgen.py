"""Builds small PDF files for the tests: made-up text pages, scans and broken files."""

from __future__ import annotations

import zlib

import numpy as np


def _esc(s: bytes) -> bytes:
    return s.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)")


def build(objects: dict[int, bytes], root: int, info: int | None = None, encrypt: int | None = None) -> bytes:
    out = bytearray(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
    offsets = {}
    for num in sorted(objects):
        offsets[num] = len(out)
        out += f"{num} 0 obj\n".encode() + objects[num] + b"\nendobj\n"
    size = max(objects) + 1
    xref = len(out)
    out += f"xref\n0 {size}\n".encode() + b"0000000000 65535 f \n"
    for num in range(1, size):
        out += (f"{offsets[num]:010d} 00000 n \n" if num in offsets else "0000000000 65535 f \n").encode()
    trailer = f"<< /Size {size} /Root {root} 0 R".encode()
    if info:
        trailer += f" /Info {info} 0 R".encode()
    if encrypt:
        trailer += f" /Encrypt {encrypt} 0 R".encode()
    out += b"trailer\n" + trailer + b" >>\nstartxref\n" + str(xref).encode() + b"\n%%EOF\n"
    return bytes(out)


def stream(data: bytes, extra: bytes = b"", flate: bool = True) -> bytes:
    body = zlib.compress(data) if flate else data
    filt = b" /Filter /FlateDecode" if flate else b""
    return b"<< /Length " + str(len(body)).encode() + filt + extra + b" >>\nstream\n" + body + b"\nendstream"


def text_pdf(pages: list[list[tuple[float, float, bytes]]], info: dict[str, bytes] | None = None,
             nested: bool = False, size=(595, 842), encrypt: bool = False, catalog: bytes = b"") -> bytes:
    """One Tj per (x, y, text), in the order given, on each page; ``catalog`` adds entries to the catalog."""
    objs: dict[int, bytes] = {1: b"<< /Type /Catalog /Pages 2 0 R " + catalog + b" >>",
                              3: b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"}
    kids = []
    n = 10
    for lines in pages:
        content = b"".join(b"BT /F1 10 Tf %g %g Td (%s) Tj ET\n" % (x, y, _esc(t)) for x, y, t in lines)
        objs[n + 1] = stream(content)
        objs[n] = (b"<< /Type /Page /Parent %d 0 R /Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>"
                   % (4 if nested else 2, n + 1))
        kids.append(n)
        n += 2
    refs = b" ".join(b"%d 0 R" % k for k in kids)
    box = b"/MediaBox [0 0 %d %d]" % size
    if nested:
        objs[2] = b"<< /Type /Pages /Kids [4 0 R] /Count %d %s >>" % (len(kids), box)
        objs[4] = b"<< /Type /Pages /Parent 2 0 R /Kids [%s] /Count %d >>" % (refs, len(kids))
    else:
        objs[2] = b"<< /Type /Pages /Kids [%s] /Count %d %s >>" % (refs, len(kids), box)
    info_num = None
    if info is not None:
        info_num = 5
        objs[5] = b"<< " + b" ".join(b"/%s (%s)" % (k.encode(), _esc(v)) for k, v in info.items()) + b" >>"
    enc = None
    if encrypt:
        enc = 6
        objs[6] = b"<< /Filter /Standard /V 1 /R 2 /O <00> /U <00> /P -4 >>"
    return build(objs, 1, info_num, enc)


def scan_pdf(images: list[np.ndarray], sizes: list[tuple[float, float]]) -> bytes:
    """One full-page RGB Flate image per page, page sizes in points."""
    objs: dict[int, bytes] = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    kids = []
    n = 10
    for img, (w, h) in zip(images, sizes):
        ih, iw = img.shape[:2]
        objs[n + 2] = stream(np.ascontiguousarray(img).tobytes(),
                             b" /Type /XObject /Subtype /Image /Width %d /Height %d /ColorSpace /DeviceRGB"
                             b" /BitsPerComponent 8" % (iw, ih))
        objs[n + 1] = stream(b"q %g 0 0 %g 0 0 cm /Im0 Do Q\n" % (w, h), flate=False)
        objs[n] = (b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 %g %g] /Resources << /XObject << /Im0 %d 0 R >> >>"
                   b" /Contents %d 0 R >>" % (w, h, n + 2, n + 1))
        kids.append(n)
        n += 3
    objs[2] = b"<< /Type /Pages /Kids [%s] /Count %d >>" % (b" ".join(b"%d 0 R" % k for k in kids), len(kids))
    return build(objs, 1)


def drawing_pdf() -> bytes:
    objs = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 2: b"<< /Type /Pages /Kids [3 0 R] /Count 1 >>",
            3: b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 200 100] /Contents 4 0 R >>",
            4: stream(b"0.5 w 10 10 m 190 90 l S 20 20 50 30 re S\n")}
    return build(objs, 1)


def broken_tree_pdf() -> bytes:
    objs = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 2: b"<< /Type /Pages /Kids [9 0 R] /Count 1 >>"}
    return build(objs, 1)


def pattern(w: int, h: int, seed: int = 0) -> np.ndarray:
    """Sample (x, y, c) = (31 * seed + 7 * x + 13 * y + 85 * c) mod 256."""
    y, x, c = np.meshgrid(np.arange(h), np.arange(w), np.arange(3), indexing="ij")
    return ((31 * seed + 7 * x + 13 * y + 85 * c) % 256).astype(np.uint8)
