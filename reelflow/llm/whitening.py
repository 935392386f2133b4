"""Whitened principal components of embeddings by the Jacobi-Davidson method.

Entries c become whole numbers floor(64 c) + 1,000,000, so sums over any number of vectors
are exact. The covariance is never formed: Spark multiplies it with a block of directions
in one pass over the centred vectors. Directions span a subspace; its Ritz pairs are locked
once their residuals reach double precision, and for the others a correction equation,
projected away from the locked directions, is solved by a few MINRES steps. All equations
advance together, so a step costs one pass whatever the number of components.

Vectors that are null, hold null or non-finite entries, or have another length than most
don't count and get no row; repeated rows count each for itself. Directions without any
variance can't be whitened and are left out, so equal vectors, or none, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm import text as tx
from reelflow.llm.totals import summed

_SCALE, _SHIFT = 64, 1_000_000
_LARGEST = 1e12  # entries beyond it would not fit the sums; they count as non-finite
_EPS = np.finfo(np.float64).eps


class Components(NamedTuple):
    """``count`` vectors with the exact ``sums`` of their whole numbers; ``directions``: a
    column for each component; ``values``: their variances; ``trace``: that of all
    dimensions together."""

    count: int
    sums: list[int]
    directions: np.ndarray
    values: np.ndarray
    trace: float


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` as a new table of the rows that count, with their whole numbers as ``_x``."""
    entries = F.col(f"`{column}`").cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= _LARGEST, F.lit(False)))
    rows = vectors.where(F.col(f"`{column}`").isNotNull() & (F.size(entries) > 0) & finite).select(
        *(f"`{c}`" for c in tx.without(vectors, ["_x"])),
        F.transform(entries, lambda c: F.floor(c * _SCALE) + _SHIFT).alias("_x"))
    rows = tx.stored(rows)
    lengths = rows.groupBy(F.size("_x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.where(F.size("_x") == (lengths.d if lengths else 0))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("_x").flatten().to_numpy().reshape(-1, size)


def _centring(count: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean: a whole number first, then the rest, so that no digits are lost."""
    near = np.array([s // count for s in sums])
    rest = np.array([s % count / count for s in sums])
    return lambda x: (x - near) - rest


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column of ``right``."""
    dot = lambda a, b: (a * b).sum(axis=0)
    safe = lambda x: np.where(np.abs(x) > 1e-300, x, np.inf)
    length = np.sqrt(dot(right, right))
    before, now, beta = np.zeros_like(right), right / safe(length), np.zeros_like(length)
    left = length
    cosines, sines = (np.ones_like(length),) * 2, (np.zeros_like(length),) * 2
    older, old, found = (np.zeros_like(right),) * 3
    for _ in range(steps):
        image = multiply(now)
        alpha = dot(now, image)
        image = image - alpha * now - beta * before
        after = np.sqrt(dot(image, image))
        delta = cosines[1] * alpha - cosines[0] * sines[1] * beta
        size = safe(np.hypot(delta, after))
        new = (now - sines[0] * beta * older - (sines[1] * alpha + cosines[0] * cosines[1] * beta) * old) / size
        cosines, sines = (cosines[1], delta / size), (sines[1], after / size)
        found = found + cosines[1] * left * new
        left = -sines[1] * left
        older, old, before, now, beta = old, new, now, image / safe(after), after
    return found


def _added(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def jacobi_davidson(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                    steps: int = 4, most_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric
    positive matrix that is known by its products with blocks of columns."""
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, wanted + 4))))[0]
    image = multiply(basis)
    for _ in range(most_rounds):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-values)
        values, turn = values[order], turn[:, order]
        basis, image = basis @ turn, image @ turn
        residual = (image - basis * values)[:, :wanted]
        exact = np.linalg.norm(residual, axis=0) <= 8 * np.sqrt(size) * _EPS * max(values[0], 1e-300)
        if exact.all() or basis.shape[1] == size:
            return values[:wanted], basis[:, :wanted]
        locked = basis[:, :wanted][:, exact]
        open_basis, shift = basis[:, :wanted][:, ~exact], values[:wanted][~exact]

        def away(x):
            x = x - locked @ (locked.T @ x)
            return x - open_basis * (open_basis * x).sum(axis=0)

        if basis.shape[1] > 4 * wanted + 8:  # keep the best directions and go on from them
            basis, image = basis[:, :2 * wanted], image[:, :2 * wanted]
        correction = minres(lambda x: away(multiply(away(x)) - shift * away(x)),
                            -away(residual[:, ~exact]), steps)
        new = _added(basis, correction)
        if not new.shape[1]:
            new = _added(basis, np.random.default_rng(basis.shape[1]).standard_normal((size, 1)))
        basis, image = np.hstack([basis, new]), np.hstack([image, multiply(new)])
    raise ArithmeticError(f"components did not settle in {most_rounds} rounds")


def fit(rows: DataFrame, components: int = 32) -> Components:
    """Principal components of the vectors ``_x`` of ``usable`` rows."""
    first = rows.select("_x").first()
    size = len(first[0]) if first else 0
    vectors = rows.select("_x")
    totals = summed(vectors, size + 1, lambda b: np.append(_matrix(b, size).sum(axis=0), b.num_rows),
                    whole=True).tolist() if size else [0]
    sums, count = totals[:-1], totals[-1]
    if not count:
        return Components(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    centred = _centring(count, sums)

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(batch):
            x = centred(_matrix(batch, size))
            return (x.T @ (x @ block)).ravel()

        return summed(vectors, block.size, part).reshape(block.shape) / count

    trace = float(summed(vectors, 1, lambda b: np.square(centred(_matrix(b, size))).sum())[0]) / count
    if not trace:
        return Components(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    values, directions = jacobi_davidson(multiply, size, components)
    varied = values > size * 16 * _EPS * values[0]
    return Components(count, sums, directions[:, varied], values[varied], trace)


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int]:
    """The exact sum over dimensions of (count x - sum)^2 for each row."""
    widest = max(abs(count * int(v) - s) for side in (x.min(axis=0), x.max(axis=0)) for v, s in zip(side, sums))
    kind = np.int64 if widest ** 2 * len(sums) < 1 << 63 and count * int(np.abs(x).max()) < 1 << 63 else object
    return np.square(x.astype(kind) * count - np.array(sums, kind)).sum(axis=1).tolist()


def whiten(rows: DataFrame, found: Components, keep: list[str]) -> DataFrame:
    """For each of the ``usable`` rows and each component: the columns ``keep``,
    ``component`` (from 1), ``n`` (vectors), ``deviation`` (sum over dimensions of
    (n x - sum)^2; null where it exceeds a long), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error``, the largest difference between the covariance of all
    whitened values and the identity matrix."""
    size, many = found.directions.shape
    made = [T.StructField("component", T.IntegerType()), T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType())]
    kept = [c for c in tx.without(rows, [*(f.name for f in made), "n", "deviation", "identity_error", "_x",
                                         "_made"]) if c in keep]
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField("deviation", T.LongType()),
                           T.StructField("_made", T.ArrayType(T.StructType(made)))])
    if not many:
        empty = rows.where("false").select(*kept, F.lit(None).cast("long").alias("deviation"),
                                           F.array().cast(schema["_made"].dataType).alias("_made"))
        return _finished(empty, kept, found.count, 0.0)
    centred = _centring(found.count, found.sums)
    scaled = found.directions / np.sqrt(found.values)
    whitened = lambda batch: centred(_matrix(batch, size)) @ scaled

    def products(batch):
        w = whitened(batch)
        return np.append((w.T @ w).ravel(), w.sum(axis=0))

    totals = summed(rows.select("_x"), many * many + many, products) / found.count
    means = totals[many * many:]
    covariance = totals[:many * many].reshape(many, many) - np.outer(means, means)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            w = whitened(batch)
            structs = pa.StructArray.from_arrays(
                [pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(w))), pa.array(w.ravel()),
                 pa.array(np.tile(found.values / found.trace, len(w)))], [f.name for f in made])
            offsets = pa.array(np.arange(len(w) + 1, dtype=np.int32) * many)
            deviations = [v if v < 1 << 63 else None for v in
                          _deviations(_matrix(batch, size), found.count, found.sums)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(deviations, pa.int64()),
                 pa.ListArray.from_arrays(offsets, structs)], names=[*kept, "deviation", "_made"])

    return _finished(rows.select(*kept, "_x").mapInArrow(run, schema), kept, found.count,
                     float(np.abs(covariance - np.eye(many)).max()))


def _finished(rows: DataFrame, kept: list[str], count: int, error: float) -> DataFrame:
    return rows.select(*kept, "deviation", F.inline("_made")).select(
        *kept, "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))
