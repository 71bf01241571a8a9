"""Baseline JPEG decoding (sequential Huffman, 8-bit samples).

Inverse DCT and colour conversion use the integer arithmetic of the
Independent JPEG Group's reference decoder (the "islow" transform and
16-bit fixed-point YCbCr), so samples agree with a standard baseline decode.
Chroma subsampled by 2 is enlarged by replication.
"""

from __future__ import annotations

import struct

import numpy as np

from docintake.kernels import DecodeError, Unsupported

# Position in the 8x8 block (row-major) of the n-th coefficient in zig-zag order.
ZIGZAG = np.array([
    0, 1, 8, 16, 9, 2, 3, 10, 17, 24, 32, 25, 18, 11, 4, 5,
    12, 19, 26, 33, 40, 48, 41, 34, 27, 20, 13, 6, 7, 14, 21, 28,
    35, 42, 49, 56, 57, 50, 43, 36, 29, 22, 15, 23, 30, 37, 44, 51,
    58, 59, 52, 45, 38, 31, 39, 46, 53, 60, 61, 54, 47, 55, 62, 63,
])


def size(data: bytes) -> tuple[int, int]:
    """(width, height) from the start-of-frame header; raises DecodeError when absent."""
    pos = 2
    n = len(data)
    if data[:2] != b"\xff\xd8":
        raise DecodeError("not a JPEG")
    while pos + 4 <= n:
        if data[pos] != 0xFF:
            raise DecodeError("JPEG marker expected")
        marker = data[pos + 1]
        if marker == 0xFF:
            pos += 1
            continue
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            pos += 2
            continue
        length = struct.unpack(">H", data[pos + 2:pos + 4])[0]
        if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
            if pos + 9 > n:
                break
            h, w = struct.unpack(">HH", data[pos + 5:pos + 9])
            if w == 0 or h == 0:
                raise DecodeError("JPEG has no pixels")
            return w, h
        if marker in (0xDA, 0xD9):
            break
        pos += 2 + length
    raise DecodeError("JPEG frame header is missing or cut")


class _Huffman:
    """Lookup by the next 16 bits: (code length, symbol) for every 16-bit prefix."""

    def __init__(self, counts: bytes, symbols: bytes):
        self.length = [0] * 65536
        self.symbol = [0] * 65536
        code = 0
        k = 0
        for bits in range(1, 17):
            for _ in range(counts[bits - 1]):
                if k >= len(symbols):
                    raise DecodeError("bad Huffman table")
                lo = code << (16 - bits)
                hi = (code + 1) << (16 - bits)
                if hi > 65536:
                    raise DecodeError("bad Huffman table")
                self.length[lo:hi] = [bits] * (hi - lo)
                self.symbol[lo:hi] = [symbols[k]] * (hi - lo)
                code += 1
                k += 1
            code <<= 1


class _Bits:
    """MSB-first bit reader over entropy-coded bytes with 0xFF00 stuffing removed."""

    def __init__(self, data: bytes):
        self.data = data
        self.pos = 0
        self.acc = 0
        self.nbits = 0

    def _fill(self, need: int):
        data = self.data
        while self.nbits < need:
            if self.pos < len(data):
                b = data[self.pos]
                self.pos += 1
            else:
                b = 0  # past the end: pad with zeros, as decoders do for a short final byte
                self.pos += 1
                if self.pos > len(data) + 8:
                    raise DecodeError("JPEG data is cut")
            self.acc = (self.acc << 8) | b
            self.nbits += 8

    def decode(self, table: _Huffman) -> int:
        self._fill(16)
        peek = (self.acc >> (self.nbits - 16)) & 0xFFFF
        n = table.length[peek]
        if n == 0:
            raise DecodeError("bad Huffman code")
        self.nbits -= n
        return table.symbol[peek]

    def receive(self, s: int) -> int:
        if s == 0:
            return 0
        self._fill(s)
        v = (self.acc >> (self.nbits - s)) & ((1 << s) - 1)
        self.nbits -= s
        if v < (1 << (s - 1)):
            v -= (1 << s) - 1
        return v

    def reset(self):
        self.acc = 0
        self.nbits = 0


def _split_entropy(data: bytes, start: int) -> tuple[list[bytes], int]:
    """Entropy-coded segments between restart markers, unstuffed; and the end position."""
    segments = []
    out = bytearray()
    pos = start
    n = len(data)
    while pos < n:
        i = data.find(b"\xff", pos)
        if i < 0 or i + 1 >= n:
            out += data[pos:]
            pos = n
            break
        out += data[pos:i]
        nxt = data[i + 1]
        if nxt == 0x00:
            out.append(0xFF)
            pos = i + 2
        elif 0xD0 <= nxt <= 0xD7:
            segments.append(bytes(out))
            out = bytearray()
            pos = i + 2
        elif nxt == 0xFF:
            pos = i + 1
        else:
            pos = i
            break
    segments.append(bytes(out))
    return segments, pos


# Fixed-point constants of the islow inverse DCT (13 fractional bits).
_C = {k: v for k, v in dict(
    F0298=2446, F0390=3196, F0541=4433, F0765=6270, F0899=7373, F1175=9633, F1501=12299,
    F1847=15137, F1961=16069, F2053=16819, F2562=20995, F3072=25172,
).items()}
_CONST_BITS = 13
_PASS1_BITS = 2


def _idct_pass(v: list[np.ndarray], shift: int) -> list[np.ndarray]:
    c = _C
    z2, z3 = v[2], v[6]
    z1 = (z2 + z3) * c["F0541"]
    tmp2 = z1 + z3 * (-c["F1847"])
    tmp3 = z1 + z2 * c["F0765"]
    tmp0 = (v[0] + v[4]) << _CONST_BITS
    tmp1 = (v[0] - v[4]) << _CONST_BITS
    tmp10, tmp13 = tmp0 + tmp3, tmp0 - tmp3
    tmp11, tmp12 = tmp1 + tmp2, tmp1 - tmp2
    t0, t1, t2, t3 = v[7], v[5], v[3], v[1]
    z1, z2, z3, z4 = t0 + t3, t1 + t2, t0 + t2, t1 + t3
    z5 = (z3 + z4) * c["F1175"]
    t0 = t0 * c["F0298"]
    t1 = t1 * c["F2053"]
    t2 = t2 * c["F3072"]
    t3 = t3 * c["F1501"]
    z1 = z1 * (-c["F0899"])
    z2 = z2 * (-c["F2562"])
    z3 = z3 * (-c["F1961"]) + z5
    z4 = z4 * (-c["F0390"]) + z5
    t0 = t0 + z1 + z3
    t1 = t1 + z2 + z4
    t2 = t2 + z2 + z3
    t3 = t3 + z1 + z4
    half = 1 << (shift - 1)

    def d(x):
        return (x + half) >> shift

    return [d(tmp10 + t3), d(tmp11 + t2), d(tmp12 + t1), d(tmp13 + t0),
            d(tmp13 - t0), d(tmp12 - t1), d(tmp11 - t2), d(tmp10 - t3)]


def idct_islow(blocks: np.ndarray) -> np.ndarray:
    """Inverse DCT of dequantised N x 8 x 8 int64 blocks to level-shifted uint8 samples."""
    cols = _idct_pass([blocks[:, k, :] for k in range(8)], _CONST_BITS - _PASS1_BITS)
    ws = np.stack(cols, axis=1)
    rows = _idct_pass([ws[:, :, k] for k in range(8)], _CONST_BITS + _PASS1_BITS + 3)
    out = np.stack(rows, axis=2) + 128
    return np.clip(out, 0, 255).astype(np.uint8)


def _fix(x: float) -> int:
    return int(x * 65536 + 0.5)


def ycc_to_rgb(y: np.ndarray, cb: np.ndarray, cr: np.ndarray) -> np.ndarray:
    """YCbCr to RGB in 16-bit fixed point, clamped."""
    y = y.astype(np.int64)
    cb = cb.astype(np.int64) - 128
    cr = cr.astype(np.int64) - 128
    half = 1 << 15
    r = y + ((_fix(1.40200) * cr + half) >> 16)
    g = y + ((-_fix(0.34414) * cb - _fix(0.71414) * cr + half) >> 16)
    b = y + ((_fix(1.77200) * cb + half) >> 16)
    return np.clip(np.stack([r, g, b], axis=-1), 0, 255).astype(np.uint8)


def decode(data: bytes) -> tuple[str, np.ndarray]:
    """(mode, H x W x C uint8 samples) of a baseline JPEG; raises DecodeError otherwise."""
    if data[:2] != b"\xff\xd8":
        raise DecodeError("not a JPEG")
    qt: dict[int, np.ndarray] = {}
    dc_tables: dict[int, _Huffman] = {}
    ac_tables: dict[int, _Huffman] = {}
    frame = None
    restart = 0
    pos = 2
    n = len(data)
    while True:
        if pos + 4 > n:
            raise DecodeError("JPEG is cut before its image data")
        if data[pos] != 0xFF:
            raise DecodeError("JPEG marker expected")
        marker = data[pos + 1]
        if marker == 0xFF:
            pos += 1
            continue
        length = struct.unpack(">H", data[pos + 2:pos + 4])[0]
        seg = data[pos + 4:pos + 2 + length]
        if len(seg) != length - 2:
            raise DecodeError("JPEG segment is cut")
        if marker == 0xDB:
            i = 0
            while i < len(seg):
                pq, tq = seg[i] >> 4, seg[i] & 15
                if pq:
                    vals = np.frombuffer(seg[i + 1:i + 129], ">u2").astype(np.int64)
                    i += 129
                else:
                    vals = np.frombuffer(seg[i + 1:i + 65], np.uint8).astype(np.int64)
                    i += 65
                if vals.size != 64:
                    raise DecodeError("bad quantisation table")
                table = np.zeros(64, np.int64)
                table[ZIGZAG] = vals
                qt[tq] = table
        elif marker == 0xC4:
            i = 0
            while i < len(seg):
                tc, th = seg[i] >> 4, seg[i] & 15
                counts = seg[i + 1:i + 17]
                total = sum(counts)
                symbols = seg[i + 17:i + 17 + total]
                (ac_tables if tc else dc_tables)[th] = _Huffman(counts, symbols)
                i += 17 + total
        elif marker in (0xC0, 0xC1):
            precision, h, w, nc = struct.unpack(">BHHB", seg[:6])
            if precision != 8:
                raise Unsupported("JPEG sample precision is not 8")
            comps = []
            for k in range(nc):
                cid, samp, tq = seg[6 + 3 * k:9 + 3 * k]
                comps.append((cid, samp >> 4, samp & 15, tq))
            frame = (w, h, comps)
        elif 0xC2 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
            raise Unsupported("progressive or arithmetic-coded JPEG")
        elif marker == 0xDD:
            restart = struct.unpack(">H", seg[:2])[0]
        elif marker == 0xDA:
            if frame is None:
                raise DecodeError("JPEG scan before frame header")
            return _decode_scan(data, pos + 2 + length, seg, frame, qt, dc_tables, ac_tables, restart)
        elif marker == 0xD9:
            raise DecodeError("JPEG has no image data")
        pos += 2 + length


def _decode_scan(data, start, sos, frame, qt, dc_tables, ac_tables, restart):
    w, h, comps = frame
    ns = sos[0]
    if ns != len(comps):
        raise Unsupported("multi-scan JPEG")
    scan = []
    for k in range(ns):
        cid, tables = sos[1 + 2 * k], sos[2 + 2 * k]
        idx = next((j for j, c in enumerate(comps) if c[0] == cid), None)
        if idx is None:
            raise DecodeError("JPEG scan names an unknown component")
        scan.append((idx, tables >> 4, tables & 15))
    hmax = max(c[1] for c in comps)
    vmax = max(c[2] for c in comps)
    mcux = (w + 8 * hmax - 1) // (8 * hmax)
    mcuy = (h + 8 * vmax - 1) // (8 * vmax)
    coefs = [np.zeros((mcuy * c[2], mcux * c[1], 64), np.int64) for c in comps]
    try:
        dcs = [dc_tables[s[1]] for s in scan]
        acs = [ac_tables[s[2]] for s in scan]
    except KeyError:
        raise DecodeError("JPEG scan uses a missing Huffman table") from None
    segments, _end = _split_entropy(data, start)
    seg_i = 0
    bits = _Bits(segments[0])
    pred = [0] * ns
    total = mcux * mcuy
    for m in range(total):
        if restart and m and m % restart == 0:
            seg_i += 1
            if seg_i >= len(segments):
                raise DecodeError("JPEG restart marker missing")
            bits = _Bits(segments[seg_i])
            pred = [0] * ns
        my, mx = divmod(m, mcux)
        for si, (ci, _td, _ta) in enumerate(scan):
            _cid, hs, vs, _tq = comps[ci]
            dct, act = dcs[si], acs[si]
            target = coefs[ci]
            for by in range(vs):
                for bx in range(hs):
                    blk = target[my * vs + by, mx * hs + bx]
                    s = bits.decode(dct)
                    pred[si] += bits.receive(s)
                    blk[0] = pred[si]
                    k = 1
                    while k < 64:
                        rs = bits.decode(act)
                        r, s = rs >> 4, rs & 15
                        if s == 0:
                            if r != 15:
                                break
                            k += 16
                            continue
                        k += r
                        if k > 63:
                            raise DecodeError("bad JPEG coefficient run")
                        blk[ZIGZAG[k]] = bits.receive(s)
                        k += 1
    planes = []
    for ci, (_cid, hs, vs, tq) in enumerate(comps):
        if tq not in qt:
            raise DecodeError("JPEG uses a missing quantisation table")
        c = coefs[ci]
        by, bx = c.shape[:2]
        blocks = (c.reshape(-1, 64) * qt[tq]).reshape(-1, 8, 8)
        pix = idct_islow(blocks).reshape(by, bx, 8, 8).transpose(0, 2, 1, 3).reshape(by * 8, bx * 8)
        ry, rx = vmax // vs, hmax // hs
        if ry > 1 or rx > 1:
            pix = np.repeat(np.repeat(pix, ry, axis=0), rx, axis=1)
        planes.append(pix[:h, :w])
    if len(planes) == 1:
        return "RGB", np.repeat(planes[0][:, :, None], 3, axis=2)
    if len(planes) == 3:
        return "RGB", ycc_to_rgb(*planes)
    raise Unsupported(f"JPEG with {len(planes)} components")
