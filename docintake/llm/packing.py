"""Packing tokenised documents into fixed windows by best-fit decreasing.

Documents longer than a window are first cut into full windows.  The rests are
placed from the longest to the shortest, each into the open window with the
least room that still holds it; a segment tree over the amounts of free room
finds that window.  A task packs the documents it reads, in blocks of bounded
memory, so no text is shuffled and no table of all lengths is needed; each
block ends with about one window that is not full.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm.tasks import map_batches, read
from docintake.llm.words import chunks, span_hashes, utf8, word_spans

WINDOW = 2048
END_OF_TEXT = 1
# Token ids a task holds before it packs them: 8 million ids of 4 bytes.
BLOCK_TOKENS = 8_000_000
# Words whose ids a Python worker remembers, about 50 bytes each, and bytes of text that are tokenised at once:
# a byte takes some 50 bytes of memory, which the worker keeps for as long as it lives.
KNOWN_WORDS, CHUNK_BYTES = 2_000_000, 1 << 20

# Letters before this one are Latin; each is one lower-case letter in its composed form.
LATIN_END = "\u0250"
# Byte-level vocabularies write a byte that is no visible character as the next letter from U+0100 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}
# Words on which a tokenizer is tried out.
_PROBES = ["word", "Hello", "GREAT", "x1", "è", "straße", "don't", "3", "(a)", "zyxwvut", "N.B"]
MARKS = ".,!?;:#*$%&"
_MARK, _ALNUM, _ACCENTED = np.zeros((3, 256), bool)
_MARK[list(MARKS.encode())] = True
_ALNUM[[c for c in range(128) if chr(c).isalnum()]] = True
# Second bytes of the letters from U+00C0 to U+00FF; the first is C3.
_ACCENTED[[c - 0x40 for c in range(0xC0, 0x100) if chr(c).isalpha()]] = True


class OpenWindows:
    """Windows with free room; finds the one with the least room for a given length."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)  # open windows below each tree node
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) of the tightest fit, or None."""
        node = self.leaves + length
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset for each length, none above ``window``."""
    places, offsets = [0] * len(lengths), [0] * len(lengths)
    open_windows, count = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take(lengths[i])
        if found is None:
            found = (count, window)
            count += 1
        place, room = found
        places[i], offsets[i] = place, window - room
        if room > lengths[i]:
            open_windows.put(place, room - lengths[i])
    return places, offsets


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of ``sizes[i]`` entries from ``starts[i]`` on, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class TokenIds:
    """Token ids of texts, with every distinct word tokenised once.

    The words of many texts are told apart by 64-bit hashes; only those not met
    before go to the tokenizer, and the ids of all are then put together at
    once.  That needs a tokenizer whose tokens do not reach across white space,
    which is tried out first.  Two more traits save work where a tokenizer has
    them: capitals are ignored, and no token reaches from a letter or digit to
    a mark such as a full stop, so that both count as words.  In 100 TB of text,
    less than one word is expected to share the hash of another that is remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"].encode() for t in json.loads(tokenizer_json).get("added_tokens", [])]
        ids = self._encode
        if any(ids(f"{a} {b}\n{a}") != ids(a) + ids(b) + ids(a) for a in _PROBES for b in _PROBES):
            raise ValueError("tokens of this tokenizer reach across white space")
        self.ignores_capitals = all(ids(a) == ids(a.lower()) for a in _PROBES)
        self.parts_marks = not any(m in s.decode() for s in self.special for m in MARKS) and all(
            ids(f"{a}{m}{b}") == ids(a) + ids(f"{m}{b}")
            for a in _PROBES if a[-1].isalnum() for m in MARKS for b in ("", m, "s"))
        self.plain_merges = all(self._merged(a) == ids(a) for a in _PROBES if _is_plain(a))
        self._forget()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        """Ids of a word that needs no normalising or splitting, straight from the merges, which is much faster."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.tokenizer.model.tokenize(letters)]

    def _forget(self) -> None:
        """Start again without words: their hashes in order with their places, and by place where their ids lie."""
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.places, self.starts, self.sizes = np.zeros((3, 0), np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Tokenise new words; their hashes are in ascending order."""
        found = []
        for word in words:
            text = word.decode()
            low = text.lower() if self.ignores_capitals else text
            found.append(self._merged(low) if self.plain_merges and _is_plain(low) else self._encode(text))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter((i for f in found for i in f), np.uint32, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids, self.sizes = np.concatenate([self.ids, new]), np.concatenate([self.sizes, sizes])
        at = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, at, hashes)
        self.places = np.insert(self.places, at, np.arange(len(self.sizes) - len(words), len(self.sizes)))

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        data, offsets = utf8(texts)
        for first, end in chunks(offsets, CHUNK_BYTES):
            part, offs = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
            if not len(part):
                yield from [np.array([end_id], np.uint32)] * (end - first)
                continue
            borders = offs
            if self.parts_marks:
                letter = _ALNUM[part[:-1]]
                letter[1:] |= (part[:-2] == 0xC3) & _ACCENTED[part[1:-1]]
                borders = np.concatenate([offs, 1 + np.flatnonzero(letter & _MARK[part[1:]])])
            starts, ends = word_spans(part, borders)
            words = self._words(part, starts, ends)
            sizes = self.sizes[words]
            ids = self.ids[ragged(self.starts[words], sizes)]
            bounds = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offs)]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield np.append(ids[a:b], np.uint32(end_id))

    def _words(self, part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word among those known, after learning the new ones."""
        if not len(starts):
            return starts
        raw = part.tobytes()
        # Capitals matter in special tokens, and before an accent that is a character of its own.
        exact = not self.ignores_capitals or b"\xcc" in raw or b"\xcd" in raw or any(s in raw for s in self.special)
        hashes, at, inverse = np.unique(span_hashes(part, starts, ends, lower=not exact) ^ np.uint64(exact),
                                        return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(hashes, self.keys, assume_unique=True)
        if new.any():
            self._learn(hashes[new], [raw[a:b] if exact else raw[a:b].lower() for a, b in
                                      zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
        return self.places[np.searchsorted(self.keys, hashes)][inverse]


def _is_plain(word: str) -> bool:
    return word.islower() and word.isalpha() and max(word) < LATIN_END


# The last tokenizer a worker used, with the words it has seen: workers outlive their tasks.
_in_use: dict[str, TokenIds] = {}


def token_ids(tokenizer_json: str) -> TokenIds:
    """The :class:`TokenIds` of a tokenizer, shared by successive tasks of a worker."""
    if tokenizer_json not in _in_use:
        _in_use.clear()
        _in_use[tokenizer_json] = TokenIds(tokenizer_json)
    return _in_use[tokenizer_json]


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_OF_TEXT,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) placed into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file whose tokens do not
    reach across white space (others are refused); it is read here and sent to
    the tasks.  Every
    document is its ids followed by ``end_id``.  Returns doc_id, start (ids of
    the document before the piece), length, ids (binary, unsigned
    little-endian 32-bit), doc_tokens, sequence_id and offset; the pieces of a
    sequence follow each other without gaps from offset 0.

    - A null, empty or blank text is the end id alone.
    - Repeated rows and rows without doc_id are packed like any other.
    - An empty table gives an empty result; further columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = json.dumps(json.load(file), ensure_ascii=False)
    token_ids(model)  # refuses an unfit tokenizer before any task starts
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def pack(held: list[tuple[int | None, bytes]], first: int):
        pieces = []
        for doc_id, ids in held:
            total = len(ids) // 4
            pieces += [(doc_id, at, min(window, total - at), ids[4 * at:4 * (at + window)], total)
                       for at in range(0, total, window)]
        places, offsets = best_fit([p[2] for p in pieces], window)
        columns = [list(c) for c in zip(*pieces)]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        batch = pa.RecordBatch.from_arrays(
            [*[pa.array(c, t) for c, t in zip(columns, types)],
             pa.array(np.array(places, np.int64) + first), pa.array(offsets, pa.int64())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        return batch, max(places) + 1

    def run(batches):
        tokens = token_ids(shipped.value)
        first = TaskContext.get().partitionId() << 33
        held, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_pylist()
            for doc_id, found in zip(ids, tokens.encode(batch.column("text"), end_id)):
                held.append((doc_id, found.astype("<u4").tobytes()))
                size += len(found)
                if size >= block_tokens:
                    packed, used = pack(held, first)
                    yield packed
                    first, held, size = first + used, [], 0
        if held:
            yield pack(held, first)[0]

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(read(spark, base, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
