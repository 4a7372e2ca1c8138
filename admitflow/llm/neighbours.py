"""Approximate nearest neighbours by an adaptive scan of the dimensions.

An index is fitted on a bounded sample of the vectors (`SAMPLE` of them, by hash): k-means centres
that cut the table into lists, a random rotation, and the number of nearest lists to probe. That
number is measured: the sample's own neighbours are searched among the sample, and as many lists are
probed as find `recall` of them. Every vector is then put in its list; long lists are cut into parts
of about `PART` vectors, so no list is one task's work. Each part is grouped with the queries that
probe its list, so both are sent to a task once, and not once for every pair of them.

Within a part, vectors are rotated and compared in blocks of columns. After each block a hypothesis
test decides which candidates go on: under a random rotation the share of a squared distance that
lies in some of the columns is beta-distributed, so a candidate whose partial distance is far above
that share of the search radius is abandoned. Queries search their nearest list first, with the
distance of a near sample vector as radius. The k-th distance found there is the radius for the other
lists, so few candidates survive in them however long the table is. Distances of the survivors are
computed anew from the original vectors in double precision.

Only the nearest `k + 1` copies of equal vectors, by id, can ever be reported, so further copies are
dropped before the search. Null, empty and zero vectors, vectors with a null or non-finite entry and
rows without an id take no part. Repeated rows count once. Ties go to the smaller id. Columns other
than the id and the vector are not used. An empty table gives no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.llm.vectors import dimension, matrix, packed, unpacked
from admitflow.operators.materialize import materialize

SAMPLE = 8_192
PART = 65_536
# Bound on the queries that meet a part in one task.
QUERIES_AT_A_PART = 65_536
MAX_LISTS = 512
QUERIES_AT_ONCE = 2_048
# Bound on the pairs of queries and candidates compared at once.
PAIRS_AT_ONCE = 2**21
CANDIDATES_AT_ONCE = 4_096
COLUMN_BLOCKS = 4
# Standard deviations above the expected share from which a candidate is abandoned.
ABANDON = 3.5
SEED = 7
FOUND = "query_id long, vec_id long, score double"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


@dataclass
class Index:
    """Centres and the sample they were fitted on, with its ids and lists; `probes` nearest lists
    are searched. `rotation` is a random orthogonal matrix."""

    centres: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray
    sample_lists: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        return squared_distances(vectors, self.centres).argmin(axis=1)

    def probed(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Which lists (columns) each query probes: the nearest ones, and more until they hold more
        than k sample vectors."""
        order = squared_distances(queries, self.centres).argsort(axis=1)
        sizes = np.bincount(self.sample_lists, minlength=len(self.centres))
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        chosen = (np.arange(len(self.centres)) < self.probes) | (before <= k)
        out = np.zeros_like(chosen)
        np.put_along_axis(out, order, chosen, axis=1)
        return out

    def squared_radius(self, ids: np.ndarray, queries: np.ndarray, probed: np.ndarray, k: int) -> np.ndarray:
        """A squared distance within which each query finds k others in the probed lists: that of
        the 2k-th sample vector there, since a test may abandon a few; infinite if there are fewer."""
        far = squared_distances(queries, self.sample)
        far[~probed[:, self.sample_lists] | (ids[:, None] == self.sample_ids)] = np.inf
        return np.partition(far, 2 * k - 1, axis=1)[:, 2 * k - 1] if far.shape[1] >= 2 * k else np.full(len(ids), np.inf)


def fit_centres(sample: np.ndarray, n: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """k-means centres; one that loses all its vectors stays where it was."""
    centres = sample[rng.choice(len(sample), n, replace=False)].copy()
    for _ in range(steps):
        own = squared_distances(sample, centres).argmin(axis=1)
        counts, order = np.bincount(own, minlength=n), own.argsort(kind="stable")
        held = np.flatnonzero(counts)
        centres[held] = np.add.reduceat(sample[order], (np.cumsum(counts) - counts)[held]) / counts[held, None]
    return centres


def fit(ids: np.ndarray, sample: np.ndarray, n_vectors: int, k: int, recall: float) -> Index:
    rng = np.random.default_rng(SEED)
    centres = fit_centres(sample, min(MAX_LISTS, max(1, int(n_vectors**0.5)), len(sample)), rng)
    lists = squared_distances(sample, centres).argmin(axis=1)
    some = rng.permutation(len(sample))[:512]
    far = squared_distances(sample[some], sample)
    far[np.arange(len(some)), some] = np.inf
    near = far.argsort(axis=1)[:, : min(k, len(sample) - 1)]
    place = squared_distances(sample[some], centres).argsort(axis=1).argsort(axis=1)
    needed = np.sort(np.take_along_axis(place, lists[near], axis=1).ravel()) + 1
    probes = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    return Index(centres, rotation, sample, ids, lists, probes)


def survivors(q: np.ndarray, radius: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) of rotated vectors that no test abandoned, from partial squared
    distances. The first test comes after as many columns as it takes to leave one in a thousand
    of a few candidates, since going on pair by pair costs far more than one product for all."""
    size = q.shape[1]
    cuts = np.linspace(0, size, min(COLUMN_BLOCKS, size) + 1).astype(int)[1:]
    rounding = 4 * size * np.finfo(q.dtype).eps * ((q * q).sum(axis=1) + (c * c).sum(axis=1).max(initial=0))

    def limit(stop: int) -> np.ndarray:
        share = stop / size
        return radius * (share + ABANDON * np.sqrt(share * (1 - share) / (size / 2 + 1))) + rounding

    def near(some: np.ndarray, stop: int) -> np.ndarray:
        # One product gives the partial squared distance less the limit. Overflows are no reason to abandon.
        a, b = q[:, :stop], some[:, :stop]
        left = np.column_stack([-2 * a, (a * a).sum(axis=1) - limit(stop), np.ones(len(a))]).astype(q.dtype)
        right = np.column_stack([b, np.ones(len(b), q.dtype), (b * b).sum(axis=1)])
        return ~(left @ right.T > 0)

    few = c[:: max(1, len(c) // 64)]
    first = next((i for i, stop in enumerate(cuts[:-1]) if near(few, stop).mean() < 0.001), len(cuts) - 1)
    rows, columns = np.divmod(np.flatnonzero(near(c, cuts[first])), len(c))
    for stop in cuts[first + 1 :]:
        on = ~(((q[rows, :stop] - c[columns, :stop]) ** 2).sum(axis=1) > limit(stop)[rows])
        rows, columns = rows[on], columns[on]
    return rows, columns


def nearest(query_ids, queries, radius, ids, candidates, rotation, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k nearest candidates that no test abandons: query ids, ids and exact distances."""
    with np.errstate(over="ignore", invalid="ignore"):
        turn = rotation.astype(candidates.dtype)
        q, c = queries @ turn, candidates @ turn
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        step = PAIRS_AT_ONCE // CANDIDATES_AT_ONCE
        for i in range(0, len(q), step):
            kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            for j in range(0, len(c), CANDIDATES_AT_ONCE):
                rows, columns = survivors(q[i : i + step], radius[i : i + step], c[j : j + CANDIDATES_AT_ONCE])
                rows, columns = rows + i, columns + j
                other = query_ids[rows] != ids[columns]
                rows, columns = rows[other], columns[other]
                cut = range(0, len(rows), PAIRS_AT_ONCE // 32)
                pairs = [(queries[rows[m : m + cut.step]].astype(np.float64), candidates[columns[m : m + cut.step]]) for m in cut]
                score = np.concatenate([*[np.sqrt(((a - b) ** 2).sum(axis=1)) for a, b in pairs], np.zeros(0)])
                rows, columns, score = map(np.concatenate, zip(kept, (rows, columns, score)))
                order = np.lexsort((ids[columns], score, rows))
                rows, columns, score = rows[order], columns[order], score[order]
                first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                kept = rows[first], columns[first], score[first]
            found.append((query_ids[kept[0]], ids[kept[1]], kept[2]))
    return tuple(map(np.concatenate, zip(*found)))


def search(rows: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector: str = "embedding", recall: float = 0.98) -> DataFrame:
    """The k nearest other vectors found for every row where `is_query` (a condition on `vec_id`)
    holds: query_id, rank (from 1), vec_id, score (Euclidean distance). `recall` is the share of
    neighbours that the probed lists should hold."""
    spark, width = rows.sparkSession, dimension(rows, vector)
    # Single-precision vectors are kept and scanned as such: half the bytes, and nothing is lost.
    kind = np.float32 if rows.schema[vector].dataType.elementType == T.FloatType() else np.float64
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, entries = matrix(batch["vector"], width)
            there = entries.any(axis=1)
            # Adding 0 turns -0 into 0, so equal vectors are equal bytes.
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(places[there])), packed((entries[there] + 0.0).astype(kind))], ["vec_id", "v"])

    source = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where("vec_id IS NOT NULL")
    vectors = source.mapInArrow(usable, "vec_id long, v binary")
    copy = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    candidates = materialize(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).dropDuplicates(["v", "vec_id"]).drop("copy"))
    sample = candidates.orderBy(F.xxhash64("v", "vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit(sample["vec_id"].to_numpy(), np.frombuffer(b"".join(sample["v"]), kind).reshape(-1, width).astype(np.float64), candidates.count(), k, recall)
    shared = spark.sparkContext.broadcast(index)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = shared.value.nearest_lists(unpacked(batch["v"], kind, width))
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), batch["vec_id"], batch["v"]], ["list", "vec_id", "v"])

    members = candidates.mapInArrow(listed, "list int, vec_id long, v binary")
    # One row per list, so a bounded table.
    parts = {r["list"]: -(-r["count"] // PART) for r in members.groupBy("list").count().collect()}
    n_parts = F.element_at(F.create_map(*[F.lit(v) for pair in parts.items() for v in pair]), F.col("list"))
    asking = materialize(source.where(is_query).mapInArrow(usable, "vec_id long, v binary").groupBy("vec_id").agg(F.min("v").alias("v")))
    shares = 1 + asking.count() // QUERIES_AT_A_PART
    tile = ["list", "part", "share"]
    part = F.pmod(F.xxhash64("vec_id"), n_parts).cast("int")
    tiles = members.select("list", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "vec_id", "v")

    def asked(first: bool):
        """The queries of each list, packed: those whose nearest list it is, or else the others that probe it."""

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for block in (batch.slice(i, QUERIES_AT_ONCE) for i in range(0, batch.num_rows, QUERIES_AT_ONCE)):
                    ids, queries = block["vec_id"].to_numpy(), unpacked(block["v"], kind, width)
                    probed = index.probed(queries, k)
                    radius = index.squared_radius(ids, queries, probed, k) if first else block["radius"].to_numpy()
                    own = index.nearest_lists(queries)[:, None] == np.arange(probed.shape[1])
                    probed &= own if first else ~own
                    for number in np.flatnonzero(probed.any(axis=0)).tolist():
                        own = probed[:, number]
                        values = [pa.array([a[own].tobytes()]) for a in (ids, queries, radius)]
                        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *values], ["list", "ids", "queries", "radius"])

        return ask

    def compared(asking: pa.Table, tile: pa.Table) -> pa.Table:
        ids, queries, radius = (b"".join(asking[c].to_pylist()) for c in ("ids", "queries", "radius"))
        found = nearest(
            np.frombuffer(ids, np.int64), np.frombuffer(queries, kind).reshape(-1, width), np.frombuffer(radius, np.float64),
            tile["vec_id"].to_numpy(), unpacked(tile["v"], kind, width), shared.value.rotation, k,
        )
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found)))

    def searched(queries: DataFrame, first: bool) -> DataFrame:
        probes = queries.mapInArrow(asked(first), "list int, ids binary, queries binary, radius binary").where(F.col("list").isin(*parts))
        probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts.cast("int") - 1)))
        probes = probes.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))
        return probes.groupBy(*tile).cogroup(tiles.groupBy(*tile)).applyInArrow(compared, FOUND)

    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    near = materialize(searched(asking, True).withColumn("rank", place).where(F.col("rank") <= k))
    # A little above the k-th distance, so rounding loses no tie.
    reach = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), (F.col("score") * F.col("score") * (1 + 1e-9)).alias("radius"))
    others = asking.join(reach, "vec_id", "left").fillna(float("inf"), ["radius"])
    found = near.drop("rank").unionByName(searched(others, False))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
