"""Exact nearest vectors by inner product, as a Voronoi join.

Vectors become integers, ``floor(256 * component)``.  A few data vectors serve as pivots;
every vector belongs to the cell of its nearest pivot, and a cell is cut into rings by the
distance to the pivot.  Each ring is summed up by its number of vectors, its distance
range and its largest norm.  From these summaries alone follow, for every query, a score
that at least k vectors reach, and for every ring a score that none of its vectors can
exceed.  A query is sent only to rings that may still beat the former, and solved there
against the ring's vectors.  A ring's vectors and the queries sent to it are both split,
so that no task holds more than a slice of either.

Queries are the smaller side, so they are what gets replicated.  The summaries number at
most ``PIVOTS * RINGS`` rows however large the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafscore.llm.tables import load, materialise

PIVOTS = 24
RINGS = 24
SLICE_ROWS = 50_000
SCALE = 256


def _integers(column) -> np.ndarray:
    """Binary vectors as rows of integers."""
    return np.frombuffer(b"".join(column), dtype="<i8").reshape(len(column), -1)


def _matrix(column) -> np.ndarray:
    """Binary vectors as rows of doubles, for distances and bounds."""
    return _integers(column).astype(np.float64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: as doubles while these hold every sum, else as integers."""
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return a.astype(np.float64) @ b.astype(np.float64).T
    return a @ b.T


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def integer_vectors(data: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(row, id, vector): vectors as binary 64-bit integers, unusable ones left out.

    A vector is unusable if it, or one of its components, is null or not finite.  Shorter
    vectors are filled up with zeros, which leaves their inner products unchanged.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = data.where(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    length = usable.agg(F.max(F.size(vector_col))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, length), dtype="<i8")
            for i, vector in enumerate(batch["vector"]):
                values = np.asarray(vector.values, dtype=np.float64)
                rows[i, : len(values)] = np.floor(SCALE * values)
            packed = pa.array([r.tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], packed], names=["row", "id", "vector"])

    rows = usable.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    return rows.mapInArrow(run, "row long, id long, vector binary")


def _assign(pivots: np.ndarray, ring_width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"].to_pylist())
            distances = _distances(vectors, pivots)
            cell = distances.argmin(axis=1)
            distance = distances[np.arange(len(cell)), cell]
            ring = np.minimum(distance / ring_width, RINGS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(ring), pa.array(distance)],
                names=[*batch.schema.names, "cell", "ring", "distance"],
            )

    return run


class _Router:
    """Sends queries to the rings that can hold one of their k best vectors."""

    def __init__(self, rings: list, pivots: np.ndarray, k: int):
        self.k = k
        self.pivots = pivots[[r["cell"] for r in rings]]
        self.near = np.array([r["near"] for r in rings])
        self.far = np.array([r["far"] for r in rings])
        self.count = np.array([r["count"] for r in rings])
        self.low, self.high = (np.array([r[c] for r in rings]) for c in ("low_norm", "high_norm"))
        self.key = np.array([(r["cell"], r["ring"]) for r in rings], dtype=np.int32)

    def needed(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ring, whether the ring must be searched.

        2 q.x = |q|^2 + |x|^2 - |q - x|^2, and |q - x| lies within the triangle
        inequality's bounds around the distance from q to the pivot.
        """
        to_pivot = _distances(queries, self.pivots)
        norm = (queries**2).sum(1)[:, None]
        closest = np.maximum(0, np.maximum(self.near - to_pivot, to_pivot - self.far))
        at_most = (norm + self.high**2 - closest**2) / 2
        at_least = (norm + self.low**2 - (to_pivot + self.far) ** 2) / 2
        # The best score that k + 1 vectors (one may be the query itself) are sure to reach.
        order = np.argsort(-at_least, axis=1)
        reached = np.cumsum(self.count[order], axis=1) > self.k
        place = np.where(reached.any(1), reached.argmax(1), -1)
        sure = np.take_along_axis(at_least, np.take_along_axis(order, place[:, None], 1), 1)
        sure[place < 0] = -np.inf
        # Scores are integers; the margin covers what doubles round off.
        return at_most >= sure - 1 - 1e-9 * (norm + self.high**2 + self.far**2 + to_pivot**2)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            query, ring = np.nonzero(self.needed(_matrix(batch["vector"].to_pylist())))
            columns = [batch[c].take(pa.array(query)) for c in ("row", "id", "vector")]
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(pa.array, self.key[ring].T.copy())], names=["row", "id", "vector", "cell", "ring"]
            )


def _slices(rings: list):
    """Number of slices of the current row's ring, from (cell, ring, count) rows; null for other rings."""
    pairs = [F.lit(x) for r in rings for x in (r["cell"] * RINGS + r["ring"], -(-r["count"] // SLICE_ROWS))]
    return F.try_element_at(F.create_map(F.lit(-1), F.lit(1), *pairs), F.col("cell") * RINGS + F.col("ring"))


def _solver(k: int):
    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(data):
            data = data.sort_values("id", kind="stable")
            ids, rows, vectors = data["id"].to_numpy(), data["row"].to_numpy(), _integers(data["vector"])
            for start in range(0, len(queries), 256):
                block = queries.iloc[start : start + 256]
                scores = _products(_integers(block["vector"]), vectors)
                none = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min + 1
                scores[block["row"].to_numpy()[:, None] == rows[None]] = none
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # stable: ties go to the smaller id
                top = np.take_along_axis(scores, best, 1)
                kept = top > none
                found.append(
                    pd.DataFrame(
                        {
                            "row": np.repeat(block["row"].to_numpy(), kept.sum(1)),
                            "query_id": np.repeat(block["id"].to_numpy(), kept.sum(1)),
                            "vec_id": ids[best[kept]],
                            "score": top[kept].astype(np.int64),
                        }
                    )
                )
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in _FOUND})

    return solve


_FOUND = ("row", "query_id", "vec_id", "score")


def nearest(
    data: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query row.

    ``is_query`` is a condition on the column ``id``.  Every usable row but the query's own
    is a candidate; equal scores go to the smaller id.  Rows that share an id are rows of
    their own.  Scores are exact as long as they fit 64 bits.
    """
    vectors = materialise(integer_vectors(data, id_col, vector_col), "vectors")
    sample = vectors.orderBy(F.xxhash64("id", "vector")).limit(PIVOTS).collect()
    if not sample:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.unique(_matrix([r["vector"] for r in sample]), axis=0)
    width = max(1.0, float(_distances(pivots, pivots).max()) * 1.5 / RINGS)
    names = "row long, id long, vector binary, cell int, ring int, distance double"
    placed = materialise(vectors.mapInArrow(_assign(pivots, width), names), "vector-cells")

    def norm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms = np.sqrt((_matrix(batch["vector"].to_pylist()) ** 2).sum(1)) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch["cell"], batch["ring"], batch["distance"], pa.array(norms)],
                names=["cell", "ring", "distance", "norm"],
            )

    rings = (
        placed.select("cell", "ring", "distance", "vector")
        .mapInArrow(norm, "cell int, ring int, distance double, norm double")
        .groupBy("cell", "ring")
        .agg(
            F.count("*").alias("count"),
            F.min("distance").alias("near"),
            F.max("distance").alias("far"),
            F.min("norm").alias("low_norm"),
            F.max("norm").alias("high_norm"),
        )
        .collect()  # at most PIVOTS * RINGS rows
    )
    router = _Router(rings, pivots, k)
    queries = placed.where(is_query).select("row", "id", "vector")
    queries = materialise(queries.mapInArrow(router, "row long, id long, vector binary, cell int, ring int"), "sent-queries")
    asked = queries.groupBy("cell", "ring").agg(F.count("*").alias("count")).collect()  # at most as many as rings
    # Every slice of a ring's vectors meets every block of its queries; rings without queries stay out.
    slices, blocks = _slices(rings), _slices(asked)

    def one(number):
        return F.pmod(F.xxhash64("row"), number).cast("int")

    def each(number):
        return F.explode(F.sequence(F.lit(0), number.cast("int") - 1))

    queries = queries.withColumn("block", one(blocks)).withColumn("slice", each(slices))
    candidates = placed.where(blocks.isNotNull()).withColumn("slice", one(slices)).withColumn("block", each(blocks))
    key = ["cell", "ring", "slice", "block"]
    found = queries.groupBy(*key).cogroup(candidates.select(*key, "row", "id", "vector").groupBy(*key)).applyInPandas(
        _solver(k), "row long, query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("row").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth id."""
    return nearest(load(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
