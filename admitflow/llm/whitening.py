"""Whitening of embeddings: rows projected on the leading components of their covariance and
scaled to unit variance.

Entries become whole numbers, floor(scale * entry), so every sum over the table is exact and does
not depend on how Spark deals the rows. The model is fitted on the distinct vectors: copies, however
many, weigh once. Two passes give their number, their sums and the products of their entries, each
centred on the nearest whole number to its mean before multiplying; the rest of the mean is taken
off exactly at the end. Only sums reach the driver, one number for each pair of dimensions.

The eigenvectors start in single precision and are refined by the iterations of Ogita and Aishima,
matrix products in extended precision. Eigenvalues too close to tell apart at the reached precision
share a small eigenproblem of their own, shifted to their mean, until the iterations can part them.

Rows whose vector is null, empty or holds a null or non-finite entry are left out; zero vectors and
repeated rows stay. Columns other than the id and the vector are not used. An empty table gives no
rows. Where fewer components have any variance than asked for, the others' `whitened` is null.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.vectors import dimension, matrix, packed, unpacked
from admitflow.operators.materialize import materialize

ROWS_AT_ONCE = 1_024
MERGED_AT_ONCE = 32
REFINEMENTS = 20
# Eigenvalues are told apart from this many times the error bound on.
APART = 100
ROUNDING = 16 * float(np.finfo(np.longdouble).eps)
# Below this size, products of whole numbers summed over ROWS_AT_ONCE rows are exact in doubles.
EXACT_IN_DOUBLES = 2**21
RESULT = (
    "{id} long, component int, n long, deviation decimal(38,0), whitened double, eigenvalue double, explained double, identity_error double"
)


@dataclass
class Whitening:
    """n distinct vectors with their sums per dimension; components (columns) with their
    eigenvalues, falling, and the trace of the covariance."""

    scale: float
    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly: 64-bit numbers where they fit, else Python's."""
        widest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if widest**2 * len(self.sums) < 2**62 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened coordinates, NaN for components without variance."""
        spread = np.where(self.eigenvalues > 0, self.eigenvalues, np.nan)
        return (centred / self.n).astype(np.float64) @ self.components / np.sqrt(spread)


def whole_numbers(entries: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(scale * entries).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield unpacked(batch["x"].slice(i, ROWS_AT_ONCE), np.int64, width)


def totals(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `measure` (rows -> one flat array) over a table of packed vectors. Each task adds up
    its rows to one array; groups of these are added on until few enough are left for the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _one_row(map(measure, _slices(batches, width)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _one_row(pickle.loads(t) for batch in batches for t in batch["total"].to_pylist())

    sums, tasks = vectors.mapInArrow(add, "total binary"), vectors.rdd.getNumPartitions()
    while tasks > MERGED_AT_ONCE:
        tasks = -(-tasks // MERGED_AT_ONCE)
        sums = sums.repartition(tasks).mapInArrow(merge, "total binary")
    return sum(pickle.loads(r["total"]) for r in sums.collect())


def _one_row(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if not np.isscalar(total):
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)])], ["total"])


def products(y: np.ndarray) -> np.ndarray:
    """The exact products of a slice's dimensions, summed over its rows, as Python's numbers."""
    if np.abs(y).max(initial=0) < EXACT_IN_DOUBLES:
        y = y.astype(np.float64)
        return (y.T @ y).astype(np.int64).astype(object)
    y = y.astype(object)
    return y.T @ y


def covariance(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number and sums of packed whole-number vectors, and n * n times their covariance, exactly."""
    n, *sums = totals(vectors, width, lambda x: np.append(len(x), x.astype(object).sum(axis=0))).tolist()
    nearest = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    gram = totals(vectors, width, lambda x: products(x - nearest).ravel()).reshape(width, width)
    rest = np.array(sums, object) - n * nearest.astype(object)
    return n, sums, n * gram - np.outer(rest, rest)


def extended(numerator: np.ndarray, denominator: int) -> np.ndarray:
    """A matrix of exact fractions in extended precision: each as a double and what that misses."""
    exact = [Fraction(int(v), denominator) for v in numerator.ravel()]
    near = np.array([float(f) for f in exact])
    missed = np.array([float(f - Fraction(d)) for f, d in zip(exact, near.tolist())])
    return (near.astype(np.longdouble) + missed).reshape(numerator.shape)


def refined(a: np.ndarray, floor: float) -> np.ndarray:
    """Unit eigenvectors (columns, by falling eigenvalue) of a symmetric matrix in extended
    precision. A matrix of entries below `floor` is rounding noise: any basis serves."""
    size, unit = np.abs(a).max(), np.eye(len(a), dtype=np.longdouble)
    if size <= floor:
        return unit
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(REFINEMENTS):
        off, s = unit - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(off))
        if max(np.abs(off).max(), np.abs(s - np.diag(values)).max()) <= ROUNDING * len(a):
            return x[:, np.argsort(-values)]
        order = np.argsort(-values)
        x, off, s, values = x[:, order], off[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        noise = APART * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(off.astype(float)))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= noise
        correction = np.where(close, off / 2, (s + values * off) / np.where(close, 1, gaps))
        x = x + x @ correction
        # What the correction adds to the lengths and angles is of its square; one step removes it.
        x = x @ (1.5 * unit - x.T @ x / 2)
        groups = np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > noise) + 1)
        if len(groups) > 1:
            for group in (g for g in groups if len(g) > 1):
                part = x[:, group]
                own = part.T @ (a @ part - values[group].mean() * part)
                x[:, group] = part @ refined((own + own.T) / 2, max(floor / size, ROUNDING * len(a)))
        elif len(a) > 1:
            # All values lie together: their differences are what is left without the mean.
            shift = np.trace(a) / len(a)
            if abs(shift) > 4 * np.abs(a - shift * unit).max():
                return refined(a - shift * unit, max(floor / size, ROUNDING * len(a)))
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues, and unit eigenvectors (columns) right to double precision. What
    rounding leaves of a zero eigenvalue counts as zero."""
    x = refined(a, 0)
    values = np.einsum("ij,ij->j", x, a @ x)
    if np.abs(a @ x - x * values).max() > 1e-15 * np.abs(a).max():
        raise ArithmeticError(f"eigenvectors did not settle in {REFINEMENTS} refinements")
    return np.where(values > ROUNDING * len(a) * np.abs(a).max(), values, 0), x


def fit(distinct: DataFrame, width: int, scale: float, components: int) -> Whitening:
    """The leading components of packed distinct vectors."""
    n, sums, numerator = covariance(distinct, width)
    values, vectors = eigenvectors(extended(numerator, n * n))
    trace = float(Fraction(int(np.trace(numerator)), n * n))
    return Whitening(scale, n, sums, vectors[:, :components].astype(np.float64), values[:components].astype(np.float64), trace)


def identity_error(distinct: DataFrame, width: int, model: Whitening) -> float | None:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all of
    them; null when no component has variance."""
    used = np.flatnonzero(model.eigenvalues > 0)
    if not len(used):
        return None

    def moments(x: np.ndarray) -> np.ndarray:
        w = model.project(model.centred(x))[:, used]
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    means, squares = np.split(totals(distinct, width, moments) / model.n, [len(used)])
    return float(np.abs(squares.reshape(len(used), -1) - np.outer(means, means) - np.eye(len(used))).max())


def whiten(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = 4, scale: float = 256) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling eigenvalue: the id,
    `component`, `n` distinct vectors fitted, `deviation` (sum over dimensions of (n * x - sum)^2),
    `whitened`, `eigenvalue`, `explained` (share of the whole variance) and `identity_error`."""
    spark, width = rows.sparkSession, dimension(rows, vector)
    result = RESULT.format(id=f"`{id_column}`")
    vectors = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([packed(whole_numbers(matrix(batch["vector"], width)[1], scale))], ["x"])

    distinct = materialize(vectors.select("vector").mapInArrow(whole, "x binary").distinct()) if width else None
    if distinct is None or distinct.isEmpty():
        return spark.createDataFrame([], result)
    model = fit(distinct, width, scale, components)
    error = identity_error(distinct, width, model)
    found = len(model.eigenvalues)
    explained = model.eigenvalues / model.trace if model.trace else np.full(found, np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, entries = matrix(batch["vector"], width)
            centred = model.centred(whole_numbers(entries, scale))
            deviation = pa.array((centred * centred).sum(axis=1).tolist(), pa.decimal128(38, 0))
            each = np.repeat(np.arange(len(places)), found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(places[each])),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(places))),
                    pa.array(np.full(len(each), model.n)),
                    deviation.take(pa.array(each)),
                    pa.array(model.project(centred).ravel(), from_pandas=True),
                    pa.array(np.tile(model.eigenvalues, len(places))),
                    pa.array(np.tile(explained, len(places)), from_pandas=True),
                    pa.array([error] * len(each), pa.float64()),
                ],
                [id_column, "component", "n", "deviation", "whitened", "eigenvalue", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, result)
