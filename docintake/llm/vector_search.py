"""Nearest vectors by cosine through balanced posting lists.

Centroids are fitted on a bounded sample, with a penalty on full clusters so
that lists come out of similar length.  Every vector is indexed: in the list of
its nearest centroid, and also in those hardly farther away, so that vectors
at a border are found from both sides.  Their centroids are found by walking a
graph of nearest centroids, held in memory by every task.

A query walks the same graph and looks into the lists whose centroids are not
much farther from it than the nearest one, up to a number of lists.  Where its
neighbours are depends on the table: close by, if the vectors form clusters.
So some queries are first compared with every vector, and the ratio of
distances and the number are set by the lists that hold their true neighbours.

Lists are cut into parts of bounded size and searched whole, whatever their
length; scores are exact and in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docintake.llm.tasks import hashed_sample, map_batches, map_groups, read
from docintake.operators.common import materialize

# Centroids are fitted on at most this many vectors, chosen by a hash of their ids.
SAMPLE = 20_000
# Vectors a list should hold, and the most centroids that are kept in memory.
LIST_SIZE = 256
MAX_LISTS = 8_192
# Most lists for one vector, and how much farther than the nearest centroid theirs may be.
COPIES, COPY_RATIO = 4, 1.05
# Share of the true neighbours to find, and the number of queries it is measured on.
RECALL, TRIAL_QUERIES = 0.95, 256
# Neighbours of a centroid in the graph, and places kept during a walk.
DEGREE, BEAM = 12, 32
PART_VECTORS, PART_QUERIES = 4_096, 1_024
# Distances to a centroid below this count as this much when they are compared.
LEAST_DISTANCE = 1e-3


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _units(v: np.ndarray) -> np.ndarray:
    largest = np.abs(v).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    v = v / largest
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]


def _in_lists(rows: pa.RecordBatch, row: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
    """The chosen ``rows`` (vec_id, embedding), each with the list it goes to."""
    return pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), *rows.take(pa.array(row)).columns],
                                      ["list", "vec_id", "embedding"])


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """``count`` unit centroids of the unit vectors ``sample``, with clusters of similar size."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.choice(len(sample), count, replace=False)]
    full = np.zeros(count)
    for _ in range(rounds):
        nearest = np.concatenate([(sample[i:i + 2048] @ centroids.T - full).argmax(1)
                                  for i in range(0, len(sample), 2048)])
        sizes = np.bincount(nearest, minlength=count)
        full = 0.5 * full + 0.02 * np.log((sizes + 1) / (len(sample) / count + 1))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.sqrt((sums ** 2).sum(1))
        filled = norms > 1e-9
        centroids[filled] = sums[filled] / norms[filled, None]
    return centroids


def neighbour_graph(centroids: np.ndarray) -> np.ndarray:
    """For each centroid its nearest others, and a few far ones so that the graph holds together."""
    count = len(centroids)
    near = np.concatenate([np.argsort(-(centroids[i:i + 1024] @ centroids.T), axis=1)[:, :DEGREE]
                           for i in range(0, count, 1024)])
    far = np.random.default_rng(1).integers(0, count, (count, 4))
    return np.concatenate([near, far], axis=1)


def walk(vectors: np.ndarray, centroids: np.ndarray, graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroids of each unit vector and their cosines, best first, by a walk over the graph.

    Every step looks at the neighbours of the best places found so far and
    ends when none of them is better.
    """
    rows = np.arange(len(vectors))[:, None]
    starts = np.linspace(0, len(centroids) - 1, min(len(centroids), BEAM)).astype(int)
    places = np.tile(starts, (len(vectors), 1))
    scores = vectors @ centroids[starts].T
    for _ in range(32):
        best = places[rows, np.argsort(-scores, axis=1)[:, :4]]
        new = np.sort(graph[best].reshape(len(vectors), -1), axis=1)
        found = np.einsum("ijk,ik->ij", centroids[new], vectors)
        found[:, 1:][new[:, 1:] == new[:, :-1]] = -np.inf
        found[(new[:, :, None] == places[:, None, :]).any(2)] = -np.inf
        both, all_scores = np.concatenate([places, new], 1), np.concatenate([scores, found], 1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :BEAM]
        better = (order >= places.shape[1]) & (all_scores[rows, order] > -np.inf)
        places, scores = both[rows, order], all_scores[rows, order]
        if not better[:, :COPIES].any():
            break
    return places, scores


def _distances(cosines: np.ndarray) -> np.ndarray:
    return np.maximum(LEAST_DISTANCE, np.sqrt(np.maximum(0, 2 - 2 * cosines)))


def walk_within(vectors: np.ndarray, centroids: np.ndarray, graph: np.ndarray, ratio: float,
                most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, centroid) for the ``most`` nearest centroids at most ``ratio`` times as far from a unit vector as the nearest.

    The walk goes on from every centroid found within the ratio to its neighbours, until no new one is.
    """
    places, scores = walk(vectors, centroids, graph)
    farthest = ratio * _distances(scores[:, 0])
    seen = np.zeros((len(vectors), len(centroids)), bool)
    row, place = np.repeat(np.arange(len(vectors)), places.shape[1]), places.ravel()
    seen[row, place] = True
    distance = _distances(scores).ravel()
    found = []
    while len(row):
        near = distance <= farthest[row]
        row, place = row[near], place[near]
        found.append((row, place, distance[near]))
        pairs = np.unique(np.repeat(row, graph.shape[1]) * len(centroids) + graph[place].ravel())
        row, place = np.divmod(pairs[~seen.ravel()[pairs]], len(centroids))
        seen[row, place] = True
        parts = [slice(i, i + 65_536) for i in range(0, len(row), 65_536)]
        distance = np.concatenate([np.zeros(0), *(_distances(np.einsum("ij,ij->i", vectors[row[p]], centroids[place[p]]))
                                                  for p in parts)])
    row, place, distance = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((distance, row))
    row, place = row[order], place[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[kept], place[kept]


def lists_to_search(postings: DataFrame, asked: DataFrame, centroids: np.ndarray, k: int,
                    recall: float = RECALL) -> tuple[float, int]:
    """How much farther than its nearest list a query must look, and into how many, for ``recall`` of its ``k`` neighbours.

    Up to ``TRIAL_QUERIES`` rows of ``asked`` are compared with all ``postings``.
    A neighbour counts as found at the nearest of the lists that hold it.
    """
    trial = hashed_sample(asked, "vec_id", TRIAL_QUERIES).toArrow()
    if not trial.num_rows:
        return 1.0, 1
    units = _units(_matrix(trial.column("embedding").combine_chunks()))
    distances = _distances(units @ centroids.T)
    nearness = np.argsort(np.argsort(distances, axis=1, kind="stable"), axis=1).astype(np.int32)
    shared = postings.sparkSession.sparkContext.broadcast((trial.column("vec_id").to_numpy(), units, nearness))

    def run(batches):
        own, units, nearness = shared.value
        rows = np.arange(len(own))[:, None]
        scores, ids, places = np.zeros((len(own), 0)), np.zeros((len(own), 0), np.int64), np.zeros((len(own), 0), np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                held = part.column("vec_id").to_numpy()
                found = units @ _units(_matrix(part.column("embedding"))).T
                found[own[:, None] == held] = -np.inf
                scores = np.concatenate([scores, found], 1)
                ids = np.concatenate([ids, np.broadcast_to(held, found.shape)], 1)
                places = np.concatenate([places, nearness[:, part.column("list").to_numpy()]], 1)
                best = np.argpartition(-scores, min(k * COPIES, scores.shape[1]) - 1, axis=1)[:, :k * COPIES]
                scores, ids, places = scores[rows, best], ids[rows, best], places[rows, best]
        query, choice = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), *(pa.array(x[query, choice]) for x in (ids, scores, places))], ["query", "vec_id", "score", "place"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    places = (map_batches(postings.select("list", "vec_id", "embedding"), run, "query long, vec_id long, score double, place int")
              .groupBy("query", "vec_id").agg(F.max("score").alias("score"), F.min("place").alias("place"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "place")).collect()
    if not places:
        return 1.0, 1
    query, place = np.array(places).T
    distances.sort(axis=1)
    # Each of the two limits may lose half of what may be lost.
    share = (1 + recall) / 2
    return (float(np.quantile(distances[query, place] / distances[query, 0], share, method="higher")) + 1e-9,
            1 + int(np.quantile(place, share, method="higher")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest to each row of ``queries`` by cosine.

    Returns query_id, rank from 1, vec_id and score (the cosine in double
    precision); equal scores go by vec_id.  A row is not its own neighbour.

    - Vectors that are null, zero, or hold null or non-finite components take no part,
      nor do those whose number of components differs from the most common one.
    - Rows that repeat a vec_id count once, at their best score.
    - About 95% of the true neighbours are found, whatever the size of the table.
    - A query with fewer than ``k`` candidates in its lists looks into all of them.
    - An empty table gives an empty result; further columns are ignored.
    """
    sound = ("embedding is not null and vec_id is not null and exists(embedding, x -> x <> 0) and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    columns = (F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = vectors.select(*columns).where(sound)
    lengths = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    usable = usable.where(F.size("embedding") == lengths["d"])
    asked = queries.select(*columns).where(sound).where(F.size("embedding") == lengths["d"])
    sample = hashed_sample(usable, "vec_id", SAMPLE, lengths["count"]).toArrow()
    sample = _units(_matrix(sample.column("embedding").combine_chunks()))
    centroids = fit_centroids(sample, int(min(MAX_LISTS, len(sample), max(1, lengths["count"] // LIST_SIZE))))
    index = vectors.sparkSession.sparkContext.broadcast((centroids, neighbour_graph(centroids)))

    def listed(batches):
        centroids, graph = index.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                places, scores = walk(_units(_matrix(part.column("embedding"))), centroids, graph)
                places, scores = places[:, :COPIES], scores[:, :COPIES]
                distance = np.sqrt(np.maximum(0, 2 - 2 * scores))
                row, choice = np.nonzero(distance <= COPY_RATIO * distance[:, :1] + 1e-9)
                yield _in_lists(part, row, places[row, choice])

    def asking(batches):
        centroids, graph = index.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                row, lists = walk_within(_units(_matrix(part.column("embedding"))), centroids, graph, *limits)
                for i in range(0, len(row), 65_536):  # rows handed on at once
                    yield _in_lists(part, row[i:i + 65_536], lists[i:i + 65_536])

    columns = "list int, vec_id long, embedding array<double>"
    postings = materialize(map_batches(usable.select("vec_id", "embedding"), listed, columns), "vector_search")
    limits = lists_to_search(postings, asked, centroids, k)
    asked_lists = materialize(map_batches(asked.select("vec_id", "embedding"), asking, columns), "vector_search")
    found = materialize(_search(postings, asked_lists, k), "vector_search")
    # Queries whose lists held too few others are asked again of every vector.
    short = (asked.select("vec_id").distinct().join(found.select(F.col("query_id").alias("vec_id"), "vec_id_").groupBy("vec_id")
             .agg(F.count_distinct("vec_id_").alias("n")), "vec_id", "left").where(f"coalesce(n, 0) < {k}").select("vec_id"))
    again = asked.join(short, "vec_id", "left_semi").withColumn("list", F.lit(0))
    if again.limit(1).count():
        found = found.unionByName(_search(usable.withColumn("list", F.lit(0)), again, k))
    best = found.groupBy("query_id", "vec_id_").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id_")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id_").alias("vec_id"), "score"))


def _search(postings: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id_, score): the best of each part of a list for each query that looks into it."""
    lengths = postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    asking = probes.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_QUERIES).cast("int").alias("blocks"))
    grid = materialize(lengths.join(asking, "list"), "vector_search")

    def dealt(df: DataFrame, own: str, of: str, other: str, others: str, asks: bool) -> DataFrame:
        return df.join(grid, "list").select(
            "list", F.pmod(F.xxhash64("vec_id"), of).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other),
            F.lit(asks).alias("asks"), "vec_id", "embedding").select("list", "part", "block", "asks", "vec_id", "embedding")

    def step(table: pa.Table):
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        v = _matrix(table.column("embedding").combine_chunks())
        if asks.all() or not asks.any():
            return None
        units = _units(v)
        held, queries, out = np.flatnonzero(~asks), np.flatnonzero(asks), []
        rough = units[queries] @ units[held].T
        rough[ids[queries][:, None] == ids[held][None, :]] = -np.inf
        for q, scores in zip(queries, rough):
            distinct = min(len(scores), k)
            least = np.partition(scores, -distinct)[-distinct]
            near = held[scores >= max(least - 1e-9, -2)]
            exact = np.einsum("ij,ij->i", units[near], np.broadcast_to(units[q], (len(near), units.shape[1])))
            order = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(order), ids[q]), ids[near][order], exact[order]))
        query, vec, score = (np.concatenate(c) for c in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(vec), pa.array(score)], ["query_id", "vec_id_", "score"])

    rows = dealt(postings, "part", "parts", "block", "blocks", False).unionByName(
        dealt(probes, "block", "blocks", "part", "parts", True))
    return map_groups(rows, ("list", "part", "block"), step, "query_id long, vec_id_ long, score double")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, base, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
