"""Ranked lexical search by range maxima over the posting lists of document segments.

One pass over the documents builds an index of the words that are asked for, in
segments of bounded size, and counts what the weights of the words depend on.
A second pass searches each segment.  A posting holds how much its word adds to
its document's score, and every posting list has a sparse table that finds the
highest of any run of postings in two looks.

A query starts with all documents of a segment as one interval.  The sum of its
words' range maxima bounds the score of every document in an interval.  The
most promising intervals are taken first: the document with the highest single
posting is scored, and the interval is split there into two with bounds of
their own.  Intervals that cannot reach the best scores found so far are never
looked into, and what a task has found in one segment counts in its next.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docintake.llm.tasks import map_batches, read
from docintake.llm.words import word_hashes
from docintake.operators.common import materialize

# Postings of an index segment; a document's postings stay together.
SEGMENT_POSTINGS = 1_000_000
# Queries answered in one pass over the documents; more take further passes.
BLOCK_QUERIES = 10_000
# Intervals split at once, and postings of an interval that are summed up rather than split further.
INTERVALS, FEW_POSTINGS = 64, 512

_letters = np.zeros(256, bool)
_letters[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
SEPARATOR = ~_letters


@dataclass
class Queries:
    """Queries as numbers of words in one sorted vocabulary, with how often each occurs."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        found = [w[b[i]:b[i + 1]] for first, end, w, b in word_hashes(pa.array(texts, pa.string()), separator=SEPARATOR)
                 for i in range(end - first)]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        counted = [np.unique(np.searchsorted(vocabulary, f), return_counts=True) for f in found]
        return cls(vocabulary, [t for t, _ in counted], [c for _, c in counted])


def build_index(docs: DataFrame, vocabulary: np.ndarray, segment_postings: int = SEGMENT_POSTINGS) -> DataFrame:
    """Index segments of ``docs`` (doc_id, text) over the words of ``vocabulary`` (sorted hashes).

    A segment has its documents' ids and lengths in words, and its postings as
    word, document and frequency in the order of words and documents.  Next to
    them stand the sums that weights need: documents and words in all, and
    documents per word of the vocabulary.
    """
    def segment(ids, lengths, keys, counts):
        lengths = np.concatenate(lengths)
        terms, docs_ = np.concatenate(keys, axis=1)
        order = np.lexsort((docs_, terms))
        return pa.RecordBatch.from_arrays(
            [pa.array([x], pa.binary()) for x in (np.concatenate(ids).tobytes(), lengths.tobytes(), terms[order].tobytes(),
                                                  docs_[order].tobytes(), np.concatenate(counts)[order].tobytes())]
            + [pa.array([int(np.count_nonzero(lengths))], pa.int64()), pa.array([int(lengths.sum())], pa.int64()),
               pa.array([np.bincount(terms, minlength=len(vocabulary))], pa.list_(pa.int64()))],
            ["ids", "lengths", "terms", "docs", "counts", "n_docs", "n_words", "with_term"])

    def run(batches):
        held, size, rows = ([], [], [], []), 0, 0
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            for first, end, words, bounds in word_hashes(batch.column("text"), separator=SEPARATOR):
                place = np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))
                asked = np.flatnonzero(vocabulary[place] == words) if len(vocabulary) else np.zeros(0, np.int64)
                doc = np.repeat(np.arange(end - first), np.diff(bounds))[asked]
                keys, counts = np.unique(place[asked] * (end - first) + doc, return_counts=True)
                terms, doc = np.divmod(keys, end - first)
                for parts, new in zip(held, (ids[first:end], np.diff(bounds).astype(np.int64),
                                             np.stack([terms, doc + rows]).astype(np.int32), counts.astype(np.int32))):
                    parts.append(new)
                size, rows = size + len(keys), rows + end - first
                if size >= segment_postings:
                    yield segment(*held)
                    held, size, rows = ([], [], [], []), 0, 0
        if rows:
            yield segment(*held)

    return map_batches(docs.where("doc_id is not null").select("doc_id", "text"), run,
                       "ids binary, lengths binary, terms binary, docs binary, counts binary, "
                       "n_docs long, n_words long, with_term array<long>")


class Segment:
    """The posting lists of a segment with their impacts and range-maximum tables."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_words: int):
        self.ids, lengths = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths"))
        terms, self.docs, counts = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("terms", "docs", "counts"))
        length = 100 - 75 + 75 * lengths * n_docs // max(1, n_words)
        self.impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[self.docs]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.keys = terms * len(self.ids) + self.docs
        # highest[k][i] is the place of the highest impact among the 2**k postings from i on.
        self.highest = [np.arange(len(terms), dtype=np.int32)]
        longest = int(np.diff(self.starts).max(initial=1))
        for k in range(longest.bit_length() - 1):
            a, b = self.highest[-1][:-(1 << k)], self.highest[-1][1 << k:]
            self.highest.append(np.where(self.impacts[a] >= self.impacts[b], a, b))

    def range_maxima(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of the highest posting in each range from ``left`` to before ``right``; -1 for empty ones."""
        found = np.full(left.shape, -1)
        level = np.frexp(np.maximum(right - left, 0))[1] - 1
        for k in np.unique(level[level >= 0]):
            at = level == k
            a, b = self.highest[k][left[at]], self.highest[k][right[at] - (1 << k)]
            found[at] = np.where(self.impacts[a] >= self.impacts[b], a, b)
        return found

    def search(self, terms: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Add the documents to ``best`` that belong there."""
        held = self.starts[terms + 1] > self.starts[terms]
        terms, times = terms[held], times[held]
        if not len(terms):
            return
        left, right = self.starts[terms][None], self.starts[terms + 1][None]
        top, sums = self._bounds(left, right, times)
        while len(sums):
            order = np.argsort(-sums, kind="stable")
            order = order[sums[order] >= best.least]
            now, later = order[:INTERVALS], order[INTERVALS:]
            few = (right[now] - left[now]).sum(1) <= FEW_POSTINGS
            self._sum_up(left[now[few]], right[now[few]], times, best)
            now = now[~few]
            # Split at the document of the highest single posting; its own score comes with the places found.
            rows = np.arange(len(now))
            highest = top[now, (np.where(top[now] >= 0, self.impacts[top[now]], 0) * times).argmax(1)]
            wanted = terms * len(self.ids) + self.docs[highest][:, None]
            at = np.searchsorted(self.keys, wanted)
            hit = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            best.add((np.where(hit, self.impacts[np.minimum(at, len(self.keys) - 1)], 0) * times).sum(1),
                     self.ids[self.docs[highest]])
            new = np.concatenate([left[now], at + hit]), np.concatenate([at, right[now]])
            new_top, new_sums = self._bounds(*new, times)
            left, right, top, sums = (np.concatenate([old[later], more]) for old, more in
                                      ((left, new[0]), (right, new[1]), (top, new_top), (sums, new_sums)))

    def _bounds(self, left: np.ndarray, right: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest posting of each word in each interval, and the sum of their impacts."""
        top = self.range_maxima(left, right)
        return top, (np.where(top >= 0, self.impacts[top], 0) * times).sum(1)

    def _sum_up(self, left: np.ndarray, right: np.ndarray, times: np.ndarray, best: Best) -> None:
        """Score all documents of small intervals from their postings."""
        sizes = (right - left).ravel()
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return
        places = np.arange(ends[-1]) + np.repeat(left.ravel() - ends + sizes, sizes)
        docs, at = np.unique(self.docs[places], return_inverse=True)
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, at, self.impacts[places] * np.repeat(np.tile(times, len(left)), sizes))
        best.add(scores, self.ids[docs])


class Best:
    """The highest scores above 0 found so far; equal ones by ascending id."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[:self.most]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.most:
                self.least = int(self.scores[-1])


def lexical_search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents (doc_id, text) that match each of ``queries`` (item_id, text) best.

    Words are runs of letters A-Z, digits and characters outside ASCII; A-Z
    count as a-z.  With N documents that have a word, L words in all, n words
    in a document and df documents that hold a word, the word weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``.  Each time it is asked for it adds
    ``weight * (10**9 tf div (1000 tf + 8 m))`` to documents that hold it tf
    times, where m is ``25 + 75 n N div L``.  Returns item_id, rank (from 1),
    doc_id and score; only scores above 0 count, equal ones go by doc_id.

    - Null and empty texts have no words: they match nothing and don't count.
    - Documents without doc_id are neither counted nor found.
    - Rows that repeat a doc_id or an item_id are documents and queries of their own.
    - An empty table on either side gives an empty result; further columns are ignored.
    """
    spark = docs.sparkSession
    numbered = materialize(queries.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()), "queries")
    found = None
    rows = numbered.orderBy("query").toLocalIterator(prefetchPartitions=True)
    while block := list(islice(rows, BLOCK_QUERIES)):
        hits = materialize(_search_block(docs, block, most), "lexical_search")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = spark.createDataFrame([], "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= most).join(numbered, "query")
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(docs: DataFrame, block: list, most: int) -> DataFrame:
    """(query, doc_id, score): the best documents that each task finds for queries held on the driver."""
    asked = Queries.of([r.text for r in block])
    numbers = [r.query for r in block]
    index = materialize(build_index(docs, asked.vocabulary), "lexical_index")
    n_docs, n_words = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    with_term = np.zeros(len(asked.vocabulary), np.int64)
    for r in index.select(F.posexplode("with_term")).groupBy("pos").agg(F.sum("col").alias("df")).toLocalIterator():
        with_term[r.pos] = r.df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in with_term.tolist()], np.int64)

    def run(batches):
        best = [Best(most) for _ in numbers]
        for batch in batches:
            for row in batch.to_pylist():
                segment = Segment(row, weights, n_docs, n_words)
                for terms, times, top in zip(asked.terms, asked.times, best):
                    segment.search(terms, times, top)
        sizes = [len(b.ids) for b in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(numbers, np.int64), sizes)), pa.array(np.concatenate([b.ids for b in best])),
             pa.array(np.concatenate([b.scores for b in best]))], ["query", "doc_id", "score"])

    return map_batches(index.select("ids", "lengths", "terms", "docs", "counts"), run, "query long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search(read(spark, base, "documents"), read(spark, base, "benchmark"))
