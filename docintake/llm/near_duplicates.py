"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch keeps its k
smallest values.  Two documents with a high Jaccard similarity agree on long
runs of consecutive retained values, so inverted lists are keyed by short runs
rather than single values: a common shingle then makes no long list, while
copies still meet in many.  In each list the document that shares the most
lists with others becomes the pivot; all members of a pivot's lists form its
group, so one pair is not looked at again for every list it shares.  Within a
group, similarity estimated from the union of two sketches drops the documents
that have no likely partner, and the full shingle sets of the rest decide.
Only as many links leave a group as connect it, never all its pairs.

Run length.  If at most a share 1 - t of the union of two sets is not common,
its common values fall into few runs, so the longest has at least
``ceil((u - m) / (m + 1))`` values for a union of u with m = floor((1 - t) u).
For t = 0.8 that is three or more from six shingles on, and two at five.
For sets larger than their sketch the same holds except with odds below one in
a billion (a run of three among 64 values that each agree with odds of 0.8).
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.llm.tasks import connected_components, map_batches, map_groups, read
from docintake.llm.words import shingle_hashes, word_hashes
from docintake.operators.common import materialize

SKETCH = 64
# Longest run used as a key: longer ones would be missed too often between large sets.
LONGEST_RUN = 3
# Shingles that one task compares at once; larger groups are cut into blocks.
BLOCK_SHINGLES = 2_000_000


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Component of near copies for each row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles satisfy ``100 * common >= percent * union``.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (true for the document that stands for its component).

    - A text with fewer words has its whole word sequence as its one shingle.
    - Null, empty and blank texts have no shingles, link to nothing and are kept.
    - Equal texts are one node of the graph, however many copies there are.
    - Rows that repeat a doc_id are judged by their own texts, each as a document of its own.
    - A row without doc_id is kept only if no document with one is in its component.
    - An empty table gives an empty result; further columns are ignored.
    """
    if not _repeats_ids(docs):
        return _components(docs, shingle_words, percent, block_shingles)
    rows = _numbered(docs.select("doc_id", "text"))
    found = _components(rows.select(F.col("row").alias("doc_id"), "text"), shingle_words, percent, block_shingles)
    ids = rows.select("row", "doc_id")
    return (found.withColumnRenamed("doc_id", "row").join(ids, "row")
            .join(ids.select(F.col("row").alias("component_id"), F.col("doc_id").alias("component")), "component_id")
            .select("doc_id", "n_shingles", F.col("component").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _repeats_ids(docs: DataFrame) -> bool:
    """Whether a doc_id occurs twice or is missing."""
    return docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count() > 0


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every ``row``, in the order of doc_id, rows without one last."""
    order = F.col("doc_id").asc_nulls_last()
    return materialize(docs.repartitionByRange(order).sortWithinPartitions(order)
                       .withColumn("row", F.monotonically_increasing_id()), "near_duplicates")


def _components(docs: DataFrame, shingle_words: int, percent: int, block_shingles: int) -> DataFrame:
    """:func:`near_duplicates` of documents whose ids do not repeat."""
    signatures = materialize(_signatures(docs, shingle_words), "near_duplicates")
    nodes = materialize(
        signatures.where("text_key is not null and doc_id is not null").groupBy("text_key")
        .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n"),
             F.min_by("sketch", "doc_id").alias("sketch")), "near_duplicates")
    members = materialize(_groups(nodes, percent / 100, block_shingles), "near_duplicates")
    likely = _likely_members(members, nodes, percent)
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    links = materialize(_links(likely, texts, shingle_words, percent), "near_duplicates")
    if members.where("blocks > 1").limit(1).count():
        rest = _across_blocks(members, connected_components(links, "near_duplicates"))
        links = links.unionByName(_links(rest, texts, shingle_words, percent))
    component = connected_components(links, "near_duplicates")
    by_text = (nodes.select("text_key", "node").join(component, "node", "left")
               .select("text_key", F.coalesce("component", "node").alias("component_id")))
    return (signatures.select("doc_id", "n_shingles", "text_key").join(by_text, "text_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, and its sketch."""
    def run(batches):
        for batch in batches:
            counts, keys, sketches = [], [], []
            for first, end, words, bounds in word_hashes(batch.column("text")):
                for i in range(end - first):
                    s = shingle_hashes(words[bounds[i]:bounds[i + 1]], shingle_words)
                    counts.append(len(s))
                    keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    sketches.append(s[:SKETCH].view(np.int64))
            ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
            values = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["doc_id", "n_shingles", "text_key", "sketch"])

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, n_shingles long, text_key binary, sketch array<long>")


def _run_lengths(n: int, t: float, longest: int) -> set[int]:
    """Lengths of the runs that a set of ``n`` shingles must be listed under."""
    found = set()
    for union in range(n, int(n / t + 1e-9) + 1):
        apart = int(union * (1 - t) + 1e-9)
        found.add(min(longest, math.ceil((union - apart) / (apart + 1))))
    return found


def _groups(nodes: DataFrame, t: float, block_shingles: int) -> DataFrame:
    """(pivot, node, n, blocks, block): the nodes that share a list with each pivot."""
    longest = LONGEST_RUN if t == 1 else min(LONGEST_RUN, max(1, math.ceil(t / (1 - t) - 1e-9) - 1))
    usual = {n: _run_lengths(n, t, longest) for n in range(1, SKETCH + 1)}
    # Small sets whose guaranteed run is shorter than the usual one are listed under both.
    runs = _run_keys(longest)
    for length in range(1, longest):
        sizes = [n for n, lengths in usual.items() if length in lengths]
        if sizes:
            runs = F.when(F.col("n").isin(sizes), F.array_union(runs, _run_keys(length))).otherwise(runs)
    listed = nodes.select("node", "n", F.explode(runs).alias("run"))
    shared = listed.groupBy("run").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1").select("run")
    listed = materialize(listed.join(shared, "run"), "near_duplicates")
    central = listed.groupBy("node").agg(F.count(F.lit(1)).alias("lists"))
    pivots = (listed.join(central, "node").groupBy("run")
              .agg(F.max(F.struct("lists", F.negative("node").alias("node"))).alias("p"))
              .select("run", F.negative("p.node").alias("pivot")))
    members = listed.join(pivots, "run").groupBy("pivot", "node").agg(F.max("n").alias("n"))
    sizes = members.groupBy("pivot").agg(
        F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"), F.count(F.lit(1)).alias("_c"))
    return (members.join(sizes.where("_c > 1"), "pivot")
            .select("pivot", "node", "n", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")))


def _run_keys(length: int):
    """Hashes of the runs of ``length`` consecutive retained values; none if there are fewer."""
    values = [f"element_at(sketch, i + {j})" for j in range(length)]
    return F.expr(f"""if(size(sketch) < {length}, cast(array() as array<bigint>),
        transform(sequence(1, greatest(size(sketch) - {length - 1}, 1)), i -> xxhash64({length}, {', '.join(values)})))""")


def _with_pivots(members: DataFrame) -> DataFrame:
    """A group cut into blocks has its pivot in every block, so that it can tie them together."""
    other = members.where("blocks > 1 and node = pivot").select(
        "pivot", "node", "n", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return members.where("blocks = 1 or node <> pivot").unionByName(other)


def _likely_members(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Members that have a likely partner, by the union of sketches; groups of several blocks stay whole.

    The estimate may fall short of the threshold by six standard deviations,
    so a pair that meets it is lost with odds below one in a hundred million.
    """
    def step(table: pa.Table):
        column = table.column("sketch").combine_chunks()
        flat = column.flatten().to_numpy().view(np.uint64)
        bounds = np.concatenate([[0], np.cumsum(np.diff(column.offsets.to_numpy()))])
        sizes = np.diff(bounds)
        full = table.column("n").to_numpy() > sizes
        top = np.where(full, flat[bounds[1:] - 1], np.uint64(2**64 - 1))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        ids = np.unique(flat, return_inverse=True)[1]
        mark = np.zeros(len(flat), bool)
        partner = np.zeros(len(sizes), bool)
        t = percent / 100
        for x in np.argsort(table.column("node").to_numpy() != table.column("pivot").to_numpy(), kind="stable"):
            if partner[x]:
                continue
            own = slice(bounds[x], bounds[x + 1])
            mark[ids[own]] = True
            common = np.add.reduceat(mark[ids], bounds[:-1], dtype=np.int64)
            mark[ids[own]] = False
            limit = np.minimum(top, top[x])
            theirs = np.bincount(owner[flat <= limit[owner]], minlength=len(sizes))
            union = theirs + np.searchsorted(flat[own], limit, side="right") - common
            margin = np.where(full | full[x], 6 * np.sqrt(t * (1 - t) / union), 1e-9)
            likely = common >= (t - margin) * union
            likely[x] = False
            if likely.any():
                partner |= likely
                partner[x] = True
        return table.select(["pivot", "block", "node"]).filter(pa.array(partner)).combine_chunks().to_batches()[0] \
            if partner.any() else None

    small = members.where("blocks = 1").join(nodes.select("node", "sketch"), "node")
    found = map_groups(small.select("pivot", "block", "node", "n", "sketch"), ("pivot", "block"), step,
                       "pivot long, block int, node long")
    large = _with_pivots(members.where("blocks > 1")).select("pivot", "block", "node")
    return found.unionByName(large).select(
        "*", F.lit(0).alias("asking"), F.lit(True).alias("asks"), F.expr("node = pivot").alias("tied"))


def _across_blocks(members: DataFrame, component: DataFrame) -> DataFrame:
    """For groups of several blocks: members not yet tied to the pivot meet every block of their group.

    Only they ask; the members they meet are marked if they are tied to it.
    """
    large = members.where("blocks > 1").join(component, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    main = large.where("node = pivot").select("pivot", F.col("component").alias("main"))
    large = large.join(main, "pivot").withColumn("tied", F.expr("component = main"))
    loose = large.where("not tied")
    asking = loose.select("pivot", "node", F.col("block").alias("asking"),
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "tied")
    blocks = loose.select("pivot", F.col("block").alias("asking")).distinct()
    asked = large.join(blocks, "pivot").select("pivot", "node", "asking", "block", F.lit(False).alias("asks"), "tied")
    return asking.unionByName(asked).select("pivot", "block", "node", "asking", "asks", "tied")


def _links(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(a, b) links confirmed on full shingle sets, enough of them to connect each group."""
    def step(table: pa.Table):
        nodes = table.column("node").to_numpy()
        asks, tied = table.column("asks").to_numpy(), table.column("tied").to_numpy()
        sets = []
        for chunk in table.column("text").chunks:
            for first, end, words, bounds in word_hashes(chunk):
                sets += [shingle_hashes(words[bounds[i]:bounds[i + 1]], shingle_words) for i in range(end - first)]
        sizes = np.array([len(s) for s in sets])
        held = np.flatnonzero(sizes)
        if len(held) < 2:
            return None
        nodes, asks, tied, sizes = nodes[held], asks[held], tied[held], sizes[held]
        ids = np.unique(np.concatenate([sets[i] for i in held]), return_inverse=True)[1]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        mark = np.zeros(len(ids), bool)
        label = np.arange(len(nodes))
        a, b = [], []
        order = np.argsort(~tied, kind="stable")
        label[tied] = order[0]
        # Two members tied to the first one need no link of their own.  If that one is not tied to the
        # pivot, this holds only where all ask: a member that does not could be the pivot's only way to them.
        settled = tied.any() or asks.all()
        for x in order:
            if not asks[x] or settled and x != order[0] and label[x] == label[order[0]]:
                continue
            mark[ids[bounds[x]:bounds[x + 1]]] = True
            common = np.add.reduceat(mark[ids], bounds[:-1], dtype=np.int64)
            mark[ids[bounds[x]:bounds[x + 1]]] = False
            linked = (100 * common >= percent * (sizes + sizes[x] - common)) & (label != label[x])
            for group in np.unique(label[linked]):
                y = np.flatnonzero(linked & (label == group))[0]
                a.append(nodes[x])
                b.append(nodes[y])
                label[label == group] = label[x]
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = members.join(texts, "node").select("pivot", "asking", "block", "node", "asks", "tied", "text")
    return map_groups(rows, ("pivot", "asking", "block"), step, "a long, b long")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Of rows equal in doc_id and text one stays.  Documents without words all stay.
    """
    if not _repeats_ids(docs):
        dropped = _components(docs, shingle_words, percent, BLOCK_SHINGLES).where("not kept").select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    rows = _numbered(docs)
    found = _components(rows.select(F.col("row").alias("doc_id"), "text"), shingle_words, percent, BLOCK_SHINGLES)
    return rows.join(found.where("not kept").select(F.col("doc_id").alias("row")), "row", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of all documents by their two-word shingles."""
    return near_duplicates(read(spark, base, "documents"), shingle_words=2)
