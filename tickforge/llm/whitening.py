"""Whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors as rows, alternating products Xv and Xᵀu build
orthonormal bases on both sides, between which X is a small bidiagonal matrix.
Its singular value decomposition gives the principal components and their
deviations. Each step is one pass over the rows: a left vector u is always X
times a short vector, so tasks work it out from their own rows and nothing as
long as the table is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import read, stored

# Entries are whole multiples of one part in so many.
GRID = 256
# A step whose new direction is this small against the largest one adds nothing.
NOTHING = 1e-12


@dataclass
class Whitening:
    """What centres and scales vectors: ``weights`` has one column per component."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])

    @property
    def weights(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def on_grid(vector: str) -> Column:
    """The vector as whole numbers, ``floor(256 * entry)``; null if it, or an entry, is null or not finite."""
    entry_is_finite = "e -> e IS NOT NULL AND NOT isnan(e) AND abs(e) < double('infinity')"
    return F.expr(f"CASE WHEN forall({vector}, {entry_is_finite}) "
                  f"THEN transform({vector}, e -> CAST(floor({GRID} * CAST(e AS DOUBLE)) AS LONG)) END")


def _rows(frame: pd.DataFrame, width: int) -> np.ndarray:
    """The vectors as rows of one matrix; shorter ones end in zeros."""
    rows = np.zeros((len(frame), width), np.int64)
    for i, x in enumerate(frame.x):
        rows[i, :len(x)] = x
    return rows


def _summed(vectors: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work``'s arrays over all batches of rows. Each task returns one array."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(work(_rows(frame, width)) for frame in batches if len(frame))
        yield pd.DataFrame({"place": range(np.size(total)), "part": np.ravel(total).astype(float)} if np.ndim(total) else
                           {"place": [], "part": []})

    parts = vectors.select("x").mapInPandas(add, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
    return np.array([row.part for row in parts.orderBy("place").collect()])


def _orthogonal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``new`` without its share in the columns of ``basis``, taken off twice for full precision."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
    return new


def bidiagonalise(products: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int, wanted: int,
                  tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (columns) and singular values of the rows behind ``products``.

    ``products(p, basis)`` is one pass: with u = Xp and U = X basis it returns
    ``Xᵀu``, ``Uᵀu`` and ``uᵀu`` in a row. Steps end once the wanted triplets no longer
    change the product, or no direction is left.
    """
    right = np.zeros((width, 0))                      # v: right basis
    short = np.zeros((width, 0))                      # p: the left basis is X times these
    images = np.zeros((width, 0))                     # Xᵀu of each left vector
    alphas, betas = [], []
    # Any start with a share in each component will do; a fixed one makes reruns agree.
    direction = np.random.default_rng(0).standard_normal(width)
    direction /= np.linalg.norm(direction)
    while True:
        right = np.column_stack([right, direction])
        p = direction - (betas[-1] * short[:, -1] if betas else 0)
        answer = products(p, short)
        image, shares, square = answer[:width], answer[width:-1], answer[-1]
        # Full reorthogonalisation of u, by way of the short vectors.
        p, image = p - short @ shares, image - images @ shares
        alpha = np.sqrt(max(square - shares @ shares, 0.0))
        if alpha <= NOTHING * max(alphas, default=0.0) or alpha == 0:
            break
        alphas.append(alpha)
        short, images = np.column_stack([short, p / alpha]), np.column_stack([images, image / alpha])
        rest = _orthogonal(images[:, -1] - alpha * direction, right)
        beta = np.linalg.norm(rest)
        size = len(alphas)
        upper = np.diag(alphas) + np.diag(betas, 1)
        left_vectors, values, _ = np.linalg.svd(upper)
        # How far each triplet is from fitting X: its last left entry times the next beta.
        off = beta * np.abs(left_vectors[-1, :wanted])
        if size == width or beta <= NOTHING * max(alphas) or (size > wanted and (off <= tolerance * values[0]).all()):
            break
        betas.append(beta)
        direction = rest / beta
    size = len(alphas)
    if not size:
        return np.zeros((width, 0)), np.zeros(0)
    # A last direction without a left vector of its own still belongs to the matrix.
    upper = np.zeros((size, right.shape[1]))
    upper[:, :size] = np.diag(alphas) + np.diag(betas[:size - 1], 1)
    if right.shape[1] > size:
        upper[-1, size] = betas[size - 1]
    _, values, turned = np.linalg.svd(upper, full_matrices=False)
    count = min(wanted, int((values > NOTHING ** 0.5 * values[0]).sum()))
    return right @ turned[:count].T, values[:count]


def fit(vectors: DataFrame, wanted: int = 4) -> Whitening | None:
    """Principal components of the distinct vectors ``x`` (lists of whole numbers); None without any spread.

    Repeated vectors count once, so a very common one does not draw the components to itself.
    """
    distinct = stored(vectors.select("x").dropDuplicates(), "distinct_vectors")
    sums = (distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place")
            .agg(F.sum(F.col("entry").cast("decimal(38,0)")).alias("total")).orderBy("place").collect())
    n, width = distinct.count(), len(sums)
    if not width:
        return None
    found = Whitening(n, [int(row.total) for row in sums], np.zeros((width, 0)), np.zeros(0), 0.0)
    mean = found.mean
    found.total_variance = float(_summed(distinct, width, lambda rows: np.square(rows - mean).sum(0)).sum()) / n

    def products(p: np.ndarray, basis: np.ndarray) -> np.ndarray:
        def work(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ p
            return np.concatenate([u @ centred, u @ (centred @ basis), [u @ u]])
        return _summed(distinct, width, work)

    found.components, values = bidiagonalise(products, width, wanted)
    found.variances = values ** 2 / n
    if not len(values):
        return None
    return found


def identity_error(vectors: DataFrame, found: Whitening) -> float:
    """The largest entry by which the covariance of the whitened distinct vectors departs from the identity."""
    mean, weights, width = found.mean, found.weights, len(found.sums)

    def work(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ weights
        return np.vstack([white.T @ white, white.sum(0)])

    size = weights.shape[1]
    parts = _summed(vectors.select("x").dropDuplicates(), width, work).reshape(size + 1, size) / found.n
    return float(np.abs(parts[:-1] - np.outer(parts[-1], parts[-1]) - np.eye(size)).max())


def _deviation(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row, the exact sum of ``(n * x - sum)²``; None beyond 64 bits."""
    reach = n * max(abs(int(rows.min())), abs(int(rows.max()))) + max(map(abs, sums))
    exact = np.int64 if reach ** 2 * rows.shape[1] < 1 << 63 else object
    away = rows.astype(exact) * n - np.array(sums, exact)
    return [int(total) if total < 1 << 63 else None for total in (away * away).sum(1)]


def whiten(vectors: DataFrame, found: Whitening) -> DataFrame:
    """One row per vector and component: ``vectors``' key with ``component`` (from 1), ``deviation`` and ``whitened``."""
    n, sums, mean, weights = found.n, found.sums, found.mean, found.weights

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if not len(frame):
                continue
            rows = _rows(frame, len(sums))
            white, size = (rows - mean) @ weights, weights.shape[1]
            yield pd.DataFrame({"vec_id": frame.vec_id.repeat(size).to_numpy(), "component": np.tile(np.arange(1, size + 1), len(rows)),
                                "deviation": pd.array(_deviation(rows, n, sums), "Int64").repeat(size), "whitened": white.ravel()})

    return vectors.select("vec_id", "x").mapInPandas(apply, "vec_id long, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """Every embedding on the leading principal components, each scaled to unit variance.

    Vectors that are null, or hold a null or an entry that is not finite, have no
    rows; shorter vectors end in zeros. There are fewer components where the
    vectors span fewer directions, and no rows where all are equal.
    """
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", on_grid("embedding").alias("x")).where("x IS NOT NULL")
    found = fit(vectors, components)
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.element_at(F.array(*map(F.lit, (found.variances / found.total_variance).tolist())), F.col("component"))
    return whiten(vectors, found).select("vec_id", "component", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                                         explained.alias("explained"), F.lit(identity_error(vectors, found)).alias("identity_error"))
