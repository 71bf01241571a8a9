"""A small PDF reader: classic cross-reference tables, page trees, text and scans.

It reads what intake needs from a PDF: the page tree, the document
information dictionary, the strings shown by each page's content stream with
their baseline positions, and, for scanned pages, the one full-page image.
Files with an ``/Encrypt`` entry raise :class:`Encrypted`; anything it cannot
follow raises :class:`~docintake.kernels.DecodeError`.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np

from docintake.kernels import DecodeError, Unsupported

MAGIC = b"%PDF-"
WHITESPACE = b"\x00\t\n\x0c\r "
DELIMITERS = b"()<>[]{}/%"
INFO_KEYS = ("Title", "Author", "Subject", "Keywords", "Creator", "Producer", "CreationDate", "ModDate")


class Encrypted(DecodeError):
    """The trailer names an /Encrypt dictionary."""


@dataclass(frozen=True)
class Ref:
    num: int
    gen: int


class Name(str):
    """A PDF name, without its slash."""


class Keyword(str):
    """A bare word in a content stream: an operator."""


@dataclass
class Stream:
    attrs: dict
    raw: bytes


_ESCAPES = {ord("n"): 10, ord("r"): 13, ord("t"): 9, ord("b"): 8, ord("f"): 12,
            ord("("): 40, ord(")"): 41, ord("\\"): 92}
_NUMBER = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)")
_WS_CLASS = set(WHITESPACE)
_STOP = set(WHITESPACE) | set(DELIMITERS)


# What the lexer gives when no token is left.
END = object()


class Lexer:
    """Tokens and objects of PDF syntax over a bytes buffer."""

    def __init__(self, data: bytes, pos: int = 0):
        self.data = data
        self.pos = pos

    def skip(self):
        d, n = self.data, len(self.data)
        while self.pos < n:
            ch = d[self.pos]
            if ch in _WS_CLASS:
                self.pos += 1
            elif ch == 0x25:  # comment to end of line
                while self.pos < n and d[self.pos] not in (10, 13):
                    self.pos += 1
            else:
                break

    def _literal(self) -> bytes:
        d, n = self.data, len(self.data)
        self.pos += 1
        depth = 1
        out = bytearray()
        while self.pos < n:
            ch = d[self.pos]
            self.pos += 1
            if ch == 0x5C:
                if self.pos >= n:
                    break
                e = d[self.pos]
                self.pos += 1
                if e in _ESCAPES:
                    out.append(_ESCAPES[e])
                elif 0x30 <= e <= 0x37:
                    digits = bytes([e])
                    while len(digits) < 3 and self.pos < n and 0x30 <= d[self.pos] <= 0x37:
                        digits += d[self.pos:self.pos + 1]
                        self.pos += 1
                    out.append(int(digits, 8) & 0xFF)
                elif e == 13:
                    if self.pos < n and d[self.pos] == 10:
                        self.pos += 1
                elif e == 10:
                    pass
                else:
                    out.append(e)
            elif ch == 0x28:
                depth += 1
                out.append(ch)
            elif ch == 0x29:
                depth -= 1
                if depth == 0:
                    return bytes(out)
                out.append(ch)
            elif ch == 13:
                # An end of line inside a string reads as a line feed.
                if self.pos < n and d[self.pos] == 10:
                    self.pos += 1
                out.append(10)
            else:
                out.append(ch)
        raise DecodeError("unterminated string")

    def _hex(self) -> bytes:
        end = self.data.find(b">", self.pos)
        if end < 0:
            raise DecodeError("unterminated hex string")
        digits = bytes(c for c in self.data[self.pos + 1:end] if c not in _WS_CLASS)
        self.pos = end + 1
        if len(digits) % 2:
            digits += b"0"
        try:
            return bytes.fromhex(digits.decode("ascii"))
        except ValueError:
            raise DecodeError("bad hex string") from None

    def _word(self) -> bytes:
        d, n = self.data, len(self.data)
        start = self.pos
        while self.pos < n and d[self.pos] not in _STOP:
            self.pos += 1
        return d[start:self.pos]

    def token(self):
        """Next token: a value (None for ``null``), or a delimiter/keyword as Keyword; END at the end."""
        self.skip()
        d = self.data
        if self.pos >= len(d):
            return END
        ch = d[self.pos]
        if ch == 0x28:
            return self._literal()
        if ch == 0x3C:
            if d[self.pos + 1:self.pos + 2] == b"<":
                self.pos += 2
                return Keyword("<<")
            return self._hex()
        if ch == 0x3E:
            if d[self.pos + 1:self.pos + 2] == b">":
                self.pos += 2
                return Keyword(">>")
            raise DecodeError("stray '>'")
        if ch in (0x5B, 0x5D, 0x7B, 0x7D):
            self.pos += 1
            return Keyword(chr(ch))
        if ch == 0x2F:
            self.pos += 1
            raw = self._word()
            name = re.sub(rb"#([0-9A-Fa-f]{2})", lambda m: bytes([int(m.group(1), 16)]), raw)
            return Name(name.decode("latin-1"))
        if ch == 0x29:
            raise DecodeError("stray ')'")
        word = self._word()
        if not word:
            self.pos += 1
            raise DecodeError("unexpected byte")
        if _NUMBER.fullmatch(word):
            return float(word) if b"." in word else int(word)
        if word == b"true":
            return True
        if word == b"false":
            return False
        if word == b"null":
            return None
        return Keyword(word.decode("latin-1"))

    def value(self, tok=END, allow_refs: bool = True):
        """One object, starting from ``tok`` when given."""
        if tok is END:
            tok = self.token()
        if tok is END:
            raise DecodeError("object is cut")
        if isinstance(tok, Keyword):
            if tok == "<<":
                out = {}
                while True:
                    key = self.token()
                    if key == ">>":
                        return out
                    if not isinstance(key, Name):
                        raise DecodeError("dictionary key is not a name")
                    out[str(key)] = self.value(allow_refs=allow_refs)
            if tok == "[":
                items = []
                while True:
                    t = self.token()
                    if t == "]":
                        return items
                    if t is END:
                        raise DecodeError("unterminated array")
                    items.append(self.value(t, allow_refs))
                    if allow_refs and len(items) >= 3 and items[-1] == Keyword("R"):
                        items[-3:] = [Ref(items[-3], items[-2])]
            if tok == "R":
                return tok
            return tok
        if isinstance(tok, int) and not isinstance(tok, bool) and allow_refs:
            save = self.pos
            t2 = self.token()
            if isinstance(t2, int) and not isinstance(t2, bool):
                t3 = self.token()
                if t3 == "R":
                    return Ref(tok, t2)
            self.pos = save
        return tok


def _inflate(raw: bytes) -> bytes:
    try:
        return zlib.decompress(raw)
    except zlib.error:
        d = zlib.decompressobj()
        try:
            out = d.decompress(raw)
        except zlib.error as exc:
            raise DecodeError(f"corrupt Flate stream: {exc}") from None
        if not out:
            raise DecodeError("corrupt Flate stream")
        return out


@dataclass
class TextRun:
    """One text-showing operation: its bytes and baseline position in page space."""
    raw: bytes
    x: float
    y: float


@dataclass
class Page:
    attrs: dict
    box: tuple[float, float, float, float]
    contents: list = field(default_factory=list)

    @property
    def width(self) -> float:
        return self.box[2] - self.box[0]

    @property
    def height(self) -> float:
        return self.box[3] - self.box[1]


class Document:
    """A parsed PDF: cross-reference table, trailer, page list and lazy objects."""

    def __init__(self, data: bytes):
        if not data.startswith(MAGIC):
            raise DecodeError("not a PDF")
        self.data = data
        self.offsets: dict[int, int] = {}
        self._cache: dict[int, object] = {}
        self.trailer = self._read_xref()
        if "Encrypt" in self.trailer:
            raise Encrypted("encrypted PDF")
        root = self.resolve(self.trailer.get("Root"))
        if not isinstance(root, dict):
            raise DecodeError("no document catalog")
        self.pages = self._page_tree(root.get("Pages"))

    # -- structure ---------------------------------------------------------
    def _read_xref(self) -> dict:
        d = self.data
        at = d.rfind(b"startxref")
        if at < 0:
            raise DecodeError("no startxref: file is cut or has no cross-reference table")
        m = re.match(rb"startxref\s+(\d+)", d[at:at + 40])
        if not m:
            raise DecodeError("bad startxref")
        pos = int(m.group(1))
        trailer: dict | None = None
        seen = set()
        while pos is not None:
            if pos in seen or pos >= len(d):
                raise DecodeError("bad cross-reference offset")
            seen.add(pos)
            lx = Lexer(d, pos)
            if lx.token() != "xref":
                raise DecodeError("no classic cross-reference table")
            while True:
                save = lx.pos
                t = lx.token()
                if t == "trailer":
                    break
                if not isinstance(t, int):
                    raise DecodeError("bad cross-reference section")
                count = lx.token()
                if not isinstance(count, int):
                    raise DecodeError("bad cross-reference section")
                lx.skip()
                for k in range(count):
                    m = re.match(rb"(\d{10}) (\d{5}) ([nf])", d[lx.pos:lx.pos + 18])
                    if not m:
                        raise DecodeError("bad cross-reference entry")
                    lx.pos += 18
                    lx.skip()
                    num = t + k
                    if m.group(3) == b"n" and num not in self.offsets:
                        self.offsets[num] = int(m.group(1))
                del save
            tdict = lx.value()
            if not isinstance(tdict, dict):
                raise DecodeError("bad trailer")
            if trailer is None:
                trailer = tdict
            prev = tdict.get("Prev")
            pos = prev if isinstance(prev, int) else None
        return trailer or {}

    def object(self, num: int):
        if num in self._cache:
            return self._cache[num]
        off = self.offsets.get(num)
        if off is None:
            raise DecodeError(f"object {num} is not in the cross-reference table")
        lx = Lexer(self.data, off)
        n1, _g, kw = lx.token(), lx.token(), lx.token()
        if n1 != num or kw != "obj":
            raise DecodeError(f"object {num} is not at its offset")
        val = lx.value()
        save = lx.pos
        if lx.token() == "stream":
            if not isinstance(val, dict):
                raise DecodeError("stream without dictionary")
            d = self.data
            start = lx.pos
            if d[start:start + 2] == b"\r\n":
                start += 2
            elif d[start:start + 1] in (b"\n", b"\r"):
                start += 1
            length = self.resolve(val.get("Length"))
            if not isinstance(length, int) or start + length > len(d):
                end = d.find(b"endstream", start)
                if end < 0:
                    raise DecodeError("stream is cut")
                raw = d[start:end].rstrip(b"\r\n")
            else:
                raw = d[start:start + length]
            val = Stream(val, raw)
        else:
            lx.pos = save
        self._cache[num] = val
        return val

    def resolve(self, v, depth: int = 0):
        while isinstance(v, Ref):
            depth += 1
            if depth > 32:
                raise DecodeError("reference loop")
            v = self.object(v.num)
        return v

    def _page_tree(self, node_ref) -> list[Page]:
        pages: list[Page] = []
        seen: set[int] = set()

        if node_ref is None:
            raise DecodeError("no page tree")
        waiting = [(node_ref, {})]
        while waiting:
            ref, inherited = waiting.pop()
            if isinstance(ref, Ref):
                if ref.num in seen:
                    raise DecodeError("page tree has a cycle")
                seen.add(ref.num)
            node = self.resolve(ref)
            if not isinstance(node, dict):
                raise DecodeError("broken page tree")
            attrs = dict(inherited)
            for key in ("MediaBox", "CropBox", "Resources", "Rotate"):
                if key in node:
                    attrs[key] = node[key]
            kind = node.get("Type")
            if kind == "Pages" or (kind is None and "Kids" in node):
                kids = self.resolve(node.get("Kids"))
                if not isinstance(kids, list):
                    raise DecodeError("broken page tree")
                waiting += [(kid, attrs) for kid in reversed(kids)]
            elif kind == "Page" or kind is None:
                box = self.resolve(attrs.get("MediaBox"))
                if not isinstance(box, list) or len(box) != 4:
                    raise DecodeError("page has no media box")
                vals = [self.resolve(b) for b in box]
                if not all(isinstance(b, (int, float)) and not isinstance(b, bool) for b in vals):
                    raise DecodeError("bad media box")
                x0, y0, x1, y1 = (float(b) for b in vals)
                page = Page(attrs, (min(x0, x1), min(y0, y1), max(x0, x1), max(y0, y1)))
                page.contents = node.get("Contents")
                pages.append(page)
            else:
                raise DecodeError("broken page tree")
        return pages

    # -- document information -----------------------------------------------
    def info(self) -> dict[str, str]:
        """Information dictionary entries, keys with the first letter lowered; strings as Latin-1."""
        info = self.resolve(self.trailer.get("Info"))
        if not isinstance(info, dict):
            return {}
        out = {}
        for key in INFO_KEYS:
            if key in info:
                v = self.resolve(info[key])
                if isinstance(v, bytes):
                    out[key[0].lower() + key[1:]] = v.decode("latin-1")
        return out

    # -- page content ---------------------------------------------------------
    def stream_data(self, s: Stream) -> bytes:
        filters = self.resolve(s.attrs.get("Filter"))
        if filters is None:
            return s.raw
        if not isinstance(filters, list):
            filters = [filters]
        data = s.raw
        for f in filters:
            f = self.resolve(f)
            if f in ("FlateDecode", "Fl"):
                data = _inflate(data)
            else:
                raise Unsupported(f"stream filter {f}")
        return data

    def content(self, page: Page) -> bytes:
        c = self.resolve(page.contents)
        if c is None:
            return b""
        parts = c if isinstance(c, list) else [c]
        out = []
        for p in parts:
            s = self.resolve(p)
            if not isinstance(s, Stream):
                raise DecodeError("page content is not a stream")
            out.append(self.stream_data(s))
        return b"\n".join(out)

    def operations(self, page: Page):
        """(operator, operands) of the page's content stream, inline images skipped."""
        lx = Lexer(self.content(page))
        operands: list = []
        while True:
            tok = lx.token()
            if tok is END:
                return
            if isinstance(tok, Keyword) and tok not in ("<<", "[", "{", "}"):
                if tok == "BI":
                    end = re.compile(rb"\sEI(?=[\s]|$)").search(lx.data, lx.pos)
                    lx.pos = end.end() if end else len(lx.data)
                    operands = []
                    yield "BI", []
                    continue
                yield str(tok), operands
                operands = []
            else:
                operands.append(lx.value(tok, allow_refs=False))

    def text_runs(self, page: Page) -> list[TextRun]:
        """Strings of every text-showing operation in stream order, with baseline positions."""
        runs: list[TextRun] = []
        ctm = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
        stack = []
        tm = tlm = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
        leading = 0.0

        def mul(a, b):
            return (a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3],
                    a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3],
                    a[4] * b[0] + a[5] * b[2] + b[4], a[4] * b[1] + a[5] * b[3] + b[5])

        def nums(ops, n):
            vals = ops[-n:] if len(ops) >= n else None
            if vals is None or not all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
                return None
            return [float(v) for v in vals]

        def show(raw: bytes):
            m = mul(tm, ctm)
            runs.append(TextRun(raw, m[4], m[5]))

        for op, ops in self.operations(page):
            if op == "q":
                stack.append(ctm)
            elif op == "Q":
                if stack:
                    ctm = stack.pop()
            elif op == "cm":
                v = nums(ops, 6)
                if v:
                    ctm = mul(tuple(v), ctm)
            elif op == "BT":
                tm = tlm = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
            elif op in ("Td", "TD"):
                v = nums(ops, 2)
                if v:
                    if op == "TD":
                        leading = -v[1]
                    tlm = mul((1.0, 0.0, 0.0, 1.0, v[0], v[1]), tlm)
                    tm = tlm
            elif op == "Tm":
                v = nums(ops, 6)
                if v:
                    tm = tlm = tuple(v)
            elif op == "TL":
                v = nums(ops, 1)
                if v:
                    leading = v[0]
            elif op == "T*":
                tlm = mul((1.0, 0.0, 0.0, 1.0, 0.0, -leading), tlm)
                tm = tlm
            elif op == "Tj":
                if ops and isinstance(ops[-1], bytes):
                    show(ops[-1])
            elif op in ("'", '"'):
                tlm = mul((1.0, 0.0, 0.0, 1.0, 0.0, -leading), tlm)
                tm = tlm
                if ops and isinstance(ops[-1], bytes):
                    show(ops[-1])
            elif op == "TJ":
                if ops and isinstance(ops[-1], list):
                    show(b"".join(x for x in ops[-1] if isinstance(x, bytes)))
        return runs

    def full_page_image(self, page: Page):
        """The page's one image covering the whole page, as an H x W x 3 array.

        Raises :class:`Unsupported` when the page draws anything else (text,
        paths, several images) or nothing at all.
        """
        ctm = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
        stack = []
        drawn = None
        for op, ops in self.operations(page):
            if op == "q":
                stack.append(ctm)
            elif op == "Q":
                ctm = stack.pop() if stack else ctm
            elif op == "cm":
                if len(ops) != 6 or not all(isinstance(v, (int, float)) for v in ops):
                    raise Unsupported("bad cm")
                a = tuple(float(v) for v in ops)
                ctm = (a[0] * ctm[0] + a[1] * ctm[2], a[0] * ctm[1] + a[1] * ctm[3],
                       a[2] * ctm[0] + a[3] * ctm[2], a[2] * ctm[1] + a[3] * ctm[3],
                       a[4] * ctm[0] + a[5] * ctm[2] + ctm[4], a[4] * ctm[1] + a[5] * ctm[3] + ctm[5])
            elif op == "Do":
                if drawn is not None or not ops or not isinstance(ops[-1], Name):
                    raise Unsupported("page draws more than one object")
                drawn = (str(ops[-1]), ctm)
            elif op in ("w", "J", "j", "M", "d", "ri", "i", "gs"):
                continue
            else:
                raise Unsupported(f"page draws with {op}")
        if drawn is None:
            raise Unsupported("page draws no image")
        name, m = drawn
        x0, y0, x1, y1 = page.box
        tol = 0.01 * max(page.width, page.height, 1.0)
        if not (abs(m[1]) < 1e-9 and abs(m[2]) < 1e-9 and abs(m[0] - page.width) <= tol
                and abs(m[3] - page.height) <= tol and abs(m[4] - x0) <= tol and abs(m[5] - y0) <= tol):
            raise Unsupported("image does not cover the page")
        res = self.resolve(page.attrs.get("Resources")) or {}
        xobjects = self.resolve(res.get("XObject")) if isinstance(res, dict) else None
        if not isinstance(xobjects, dict) or name not in xobjects:
            raise DecodeError("image resource is missing")
        img = self.resolve(xobjects[name])
        if not isinstance(img, Stream) or img.attrs.get("Subtype") != "Image":
            raise Unsupported("drawn object is not an image")
        return self._image_pixels(img)

    def _image_pixels(self, img: Stream) -> np.ndarray:
        a = img.attrs
        w, h = self.resolve(a.get("Width")), self.resolve(a.get("Height"))
        bpc = self.resolve(a.get("BitsPerComponent"))
        cs = self.resolve(a.get("ColorSpace"))
        filters = self.resolve(a.get("Filter"))
        flist = filters if isinstance(filters, list) else ([filters] if filters else [])
        if flist and self.resolve(flist[-1]) in ("DCTDecode", "DCT"):
            from docintake.kernels import jpeg
            _mode, px = jpeg.decode(img.raw)
            return px if px.shape[2] == 3 else np.repeat(px, 3, axis=2)
        if not isinstance(w, int) or not isinstance(h, int) or w <= 0 or h <= 0:
            raise DecodeError("bad image size")
        if bpc != 8 or a.get("DecodeParms") is not None:
            raise Unsupported("image encoding")
        channels = {"DeviceRGB": 3, "DeviceGray": 1}.get(cs) if isinstance(cs, str) else None
        if channels is None:
            raise Unsupported(f"image colour space {cs}")
        data = self.stream_data(img)
        if len(data) < w * h * channels:
            raise DecodeError("image data is cut")
        px = np.frombuffer(data[:w * h * channels], np.uint8).reshape(h, w, channels)
        return px if channels == 3 else np.repeat(px, 3, axis=2)


def winansi(raw: bytes) -> str:
    """Bytes of a simple font string as WinAnsi text (undefined codes read as Latin-1)."""
    try:
        return raw.decode("cp1252")
    except UnicodeDecodeError:
        return "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in raw)


def page_text(doc: Document, page: Page, reading_order: bool = False) -> str:
    """Each shown string followed by a newline, in stream or reading order."""
    runs = doc.text_runs(page)
    if reading_order:
        runs = [r for _i, r in sorted(enumerate(runs), key=lambda ir: (-round(ir[1].y, 6), round(ir[1].x, 6), ir[0]))]
    return "".join(winansi(r.raw) + "\n" for r in runs)


def render_region(pixels: np.ndarray, page_w: float, page_h: float, zoom: float,
                  x0: int, y0: int, width: int, height: int) -> np.ndarray:
    """Sample the page image at 72 * zoom DPI over output pixels [x0, x0+width) x [y0, y0+height).

    Output pixel centres are mapped back to page points and then to the nearest
    image sample; the origin is the page's top left.
    """
    ih, iw = pixels.shape[:2]
    cols = ((np.arange(x0, x0 + width) + 0.5) / zoom) * (iw / page_w)
    rows = ((np.arange(y0, y0 + height) + 0.5) / zoom) * (ih / page_h)
    ci = np.clip(np.floor(cols).astype(np.int64), 0, iw - 1)
    ri = np.clip(np.floor(rows).astype(np.int64), 0, ih - 1)
    return np.ascontiguousarray(pixels[ri][:, ci])
