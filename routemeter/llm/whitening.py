"""Whitened embeddings: the widest directions of a table of vectors, with unit variance.

Jacobi-Davidson finds the leading eigenvectors of the covariance without building it. The
only thing asked of the vectors is a product: every task centres its vectors, multiplies
them with a few directions and adds up. A small search space gives the best guesses so far
(Rayleigh-Ritz). Each guess is then improved by the solution of its correction equation, in
which all guesses are projected out; MINRES solves those of all guesses together, so that one
pass over the vectors serves them all. A guess whose residual reaches double precision is
locked: it stays in the search space and is projected out, but is corrected no more."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.sources.storage import new_folder

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
#: Residuals of this part of the largest eigenvalue are as small as doubles allow.
PRECISION = 5e-14
#: Most steps of MINRES for one correction, and most directions in the search space, as a
#: multiple of the components asked for.
INNER_STEPS, SPACE = 5, 12
MOST_ROUNDS = 100
#: Most tasks of one product, each of which sends its sums to Spark's driver.
MOST_TASKS = 4096

Product = Callable[[np.ndarray], np.ndarray]


def _orthogonal(block: np.ndarray, to: np.ndarray) -> np.ndarray:
    """A basis of what ``block`` adds to the orthonormal columns ``to``."""
    size = np.linalg.norm(block, axis=0)
    block = block[:, size > 0] / size[size > 0]
    for _ in range(2):
        block = block - to @ (to.T @ block)
    left, size, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, size > 1e-10]
    return np.linalg.qr(left - to @ (to.T @ left))[0]


def minres(product: Product, right: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Approximate solutions x of product(x) = right for a symmetric ``product``; the columns
    are systems of their own. Ends when all residuals fell by ``tolerance``."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    start, left = np.maximum(beta, tiny), beta.copy()
    before, now = np.zeros_like(right), right / start
    x, w_before, w_now = (np.zeros_like(right) for _ in range(3))
    cos_before, cos, sin_before, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(steps):
        after = product(now)
        alpha = (now * after).sum(0)
        after = after - alpha * now - beta * before
        next_beta = np.linalg.norm(after, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        first = np.maximum(np.hypot(delta, next_beta), tiny)
        w = (now - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w_now) / first
        cos_before, cos, sin_before, sin = cos, delta / first, sin, next_beta / first
        x += cos * left * w
        left = -sin * left
        w_before, w_now, before = w_now, w, now
        now, beta = after / np.maximum(next_beta, tiny), next_beta
        if (np.abs(left) <= tolerance * start).all():
            break
    return x


def leading_eigenpairs(product: Product, width: int, k: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric ``product`` of ``width`` dimensions, and
    their unit eigenvectors as columns; all of them if there are fewer."""
    k = min(k, width)
    space = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, min(width, 2 * k))))[0]
    image, rounds = product(space), 0
    while True:
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        guess, guess_image = space @ turn[:, :k], image @ turn[:, :k]
        residual = guess_image - guess * values[:k]
        size = np.linalg.norm(residual, axis=0)
        unlocked = np.flatnonzero(size > PRECISION * max(abs(values[0]), np.finfo(float).tiny))
        if not len(unlocked) or space.shape[1] == width:
            return values[:k], guess
        if (rounds := rounds + 1) > MOST_ROUNDS:
            raise ArithmeticError(f"eigenvectors did not converge: residuals {size}")

        def corrected(x: np.ndarray) -> np.ndarray:
            x = x - guess @ (guess.T @ x)
            y = product(x) - x * values[unlocked]
            return y - guess @ (guess.T @ y)

        step = minres(corrected, -residual[:, unlocked], INNER_STEPS, max(1e-3, 0.5**rounds))
        if space.shape[1] + len(unlocked) > SPACE * k:
            space, image = space @ turn[:, : 2 * k], image @ turn[:, : 2 * k]
        more = _orthogonal(step, space)
        space, image = np.hstack([space, more]), np.hstack([image, product(more)])


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, whole numbers: floor(SCALE * entry) + SHIFT of every vector that
    is not null and holds no null, infinite or undefined entries. Shorter vectors count as if
    followed by zeros."""
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    kept = embeddings.where(F.col("embedding").isNotNull() & sound)
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    even = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    return kept.select("vec_id", F.transform(even, lambda c: F.floor(SCALE * c.cast("double")) + SHIFT).alias("x"))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, width)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: type = np.float64) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; one array per task is collected."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b, width)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

    rows = vectors.select("x").coalesce(MOST_TASKS).mapInArrow(sums, "total binary").collect()
    return sum(np.frombuffer(r.total, kind) for r in rows)


def whiten(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error`` for every row of ``vectors`` (``vec_id``, ``x``) and the ``k`` widest
    directions.

    ``whitened`` is the centred vector along the direction in standard deviations, and
    ``explained`` the direction's part of the whole variance. ``deviation`` is the squared
    distance from the mean times n squared, exact; null if it is beyond 64 bits.
    ``identity_error`` is how far the covariance of the whitened vectors is from the identity.
    Directions without variance are left out, so equal vectors give no rows. All ``x``
    must have one width. Repeated rows count, and come back, each."""
    spark = vectors.sparkSession
    folder = new_folder(spark, "vectors")
    vectors.write.parquet(folder)
    vectors = spark.read.schema(vectors.schema).parquet(folder)
    n, width = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return spark.createDataFrame([], schema)
    total = _summed(vectors, lambda x: x.sum(0), width, np.int64)
    mean = total / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ directions)).ravel()

        return _summed(vectors, part, width).reshape(width, -1) / n

    variance = _summed(vectors, lambda x: np.array([((x - mean) ** 2).sum()]), width)[0] / n
    values, directions = leading_eigenpairs(product, width, k)
    wide = values > 1e-12 * max(variance, 1e-12)
    values, scaled = values[wide], directions[:, wide] / np.sqrt(values[wide])
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)

    def covariance(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return (white.T @ white).ravel()

    error = float(np.abs(_summed(vectors, covariance, width).reshape(k, k) / n - np.eye(k)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, each = _matrix(batch, width), np.repeat(np.arange(batch.num_rows), k)
            far = n * x - total
            beyond = (far.astype(float) ** 2).sum(1) >= 2.0**63
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows),
                "n": np.full(len(each), n),
                "deviation": pa.array((far * far).sum(1)[each], mask=beyond[each]),
                "whitened": ((x - mean) @ scaled).ravel(),
                "explained": np.tile(values / variance, batch.num_rows),
                "identity_error": np.full(len(each), error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(rows, schema)


def whitened_embeddings(embeddings: DataFrame) -> DataFrame:
    """The table's sound vectors on its ``COMPONENTS`` widest directions."""
    return whiten(whole_vectors(embeddings))
