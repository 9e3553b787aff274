"""Whitening embeddings with principal components from an exact characteristic polynomial.

Vectors are rounded to whole numbers, so their scatter matrix is exact, and so is
its characteristic polynomial: tasks work it out modulo many primes, by reduction
to Hessenberg form, and the remainders determine the coefficients.  All roots are
real, so the sign changes of the polynomial, shifted to a point, count the roots
beyond it; this parts them and pins each down to far more digits than a double
has.  With a root known so well, a few steps of inverse iteration give its vector.

Rows are only read and summed up by tasks; what reaches the driver are matrices
of the vectors' dimension.  The work on the polynomial grows with about the fifth
power of that dimension and suits some hundred dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.llm.common import read

#: Steps per unit, and the number added to keep rounded entries positive.
STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 32
#: Binary digits to which roots are known, relative to the largest.
ROOT_BITS = 100
TOP_PRIME = 1 << 31
LONG = 1 << 63
EXACT_DOUBLE = 1 << 53


def characteristic_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo a prime below 2**31, from the constant up."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        filled = np.flatnonzero(h[k + 1:, k])
        if not len(filled):
            continue
        pivot, to = k + 1 + filled[0], k + 1
        h[[pivot, to]] = h[[to, pivot]]
        h[:, [pivot, to]] = h[:, [to, pivot]]
        factors = h[to + 1:, k] * pow(int(h[to, k]), -1, prime) % prime
        h[to + 1:] = (h[to + 1:] - factors[:, None] * h[to]) % prime
        h[:, to] = (h[:, to] + (h[:, to + 1:] * factors % prime).sum(axis=1)) % prime
    # The polynomial of each leading block follows from those of the smaller ones.
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        taken = (weights[:, None] * polynomials[:k + 1] % prime).sum(axis=0)
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] = (polynomials[k + 1] - taken) % prime
    return polynomials[size]


def primes_below(top: int, bits: int) -> list[int]:
    """The largest primes below ``top`` whose product has more than ``bits`` binary digits."""
    small = np.ones(math.isqrt(top) + 1, bool)
    small[:2] = False
    for i in range(2, math.isqrt(len(small)) + 1):
        small[i * i::i] = False
    found: list[int] = []
    wanted = bits // (top.bit_length() - 2) + 1
    while len(found) < wanted:
        low = top - (1 << 14)
        left = np.ones(top - low, bool)
        for p in np.flatnonzero(small).tolist():
            left[-low % p::p] = False
        found += (np.flatnonzero(left) + low).tolist()[::-1]
        top = low
    return found[:wanted]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(xI - matrix), from the constant up, for a symmetric matrix without negative roots."""
    size = len(matrix)
    # No coefficient exceeds the product of all (1 + root), which is largest if all are equal.
    most = (1 + int(np.trace(matrix)) // size + 1) ** size
    primes = primes_below(TOP_PRIME, most.bit_length() + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(left=[characteristic_mod(matrix, prime) for prime in rows["prime"].tolist()])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    remainders = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
                  .mapInPandas(run, "prime long, left array<long>").collect())
    product = math.prod(row["prime"] for row in remainders)
    total = [0] * (size + 1)
    for prime, left in remainders:
        rest = product // prime
        unit = rest * pow(rest, -1, prime)
        total = [t + unit * x for t, x in zip(total, left, strict=True)]
    return [t - product if 2 * t > product else t for t in (t % product for t in total)]


def _shifted(polynomial: list[int], by: int) -> list[int]:
    """Coefficients of p(x + by)."""
    out = list(polynomial)
    for i in range(len(out) - 1):
        for k in range(len(out) - 2, i - 1, -1):
            out[k] += by * out[k + 1]
    return out


def _beyond(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, for a polynomial whose roots are all real: its sign changes there."""
    signs = [c > 0 for c in _shifted(polynomial, point) if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _is_negative(polynomial: list[int], point: int) -> bool:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return value < 0


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling and each as often as it occurs, as whole multiples of 2**-shift, and that shift."""
    size = len(polynomial) - 1
    trace = -polynomial[-2]
    if trace <= 0:
        return [], 0
    shift = max(0, bits - trace.bit_length())
    scaled = [c << (shift * (size - k)) for k, c in enumerate(polynomial)]
    top = (trace << shift) + 1
    found: list[int] = []
    spans = [(0, top, _beyond(scaled, 0), 0)]
    while spans and len(found) < count:
        low, high, over_low, over_high = spans.pop()
        inside = over_low - over_high
        if not inside:
            continue
        if inside == 1:
            # One root between: its side shows in the polynomial's sign, which is that of the number of roots beyond.
            while high - low > 1:
                middle = (low + high) // 2
                if _is_negative(scaled, middle) == bool(over_low % 2):
                    low = middle
                else:
                    high = middle
        if high - low <= 1:
            found += [high] * inside
            continue
        middle = (low + high) // 2
        over_middle = _beyond(scaled, middle)
        spans += [(low, middle, over_low, over_middle), (middle, high, over_middle, over_high)]
    return found[:count], shift


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Elimination with row exchanges in extended precision; a vanishing pivot counts as a tiny one."""
    m = np.column_stack([matrix, right])
    size, tiny = len(matrix), np.finfo(m.dtype).eps * np.abs(matrix).max()
    for k in range(size):
        pivot = k + int(np.abs(m[k:, k]).argmax())
        m[[k, pivot]] = m[[pivot, k]]
        if abs(m[k, k]) < tiny:
            m[k, k] = tiny
        m[k + 1:, k:] -= (m[k + 1:, k] / m[k, k])[:, None] * m[k, k:]
    for k in range(size - 1, -1, -1):
        m[k, -1] = (m[k, -1] - m[k, k + 1:-1] @ m[k + 1:, -1]) / m[k, k]
    return m[:, -1]


def null_vectors(matrix: np.ndarray, roots: list[float]) -> np.ndarray:
    """A unit vector per root (rows), each orthogonal to those before, by inverse iteration."""
    found = np.zeros((0, len(matrix)), np.longdouble)
    for number, root in enumerate(roots):
        vector = np.cos(np.arange(1, len(matrix) + 1, dtype=np.longdouble) * (number + 1))
        for _ in range(4):
            vector = _solve(matrix - root * np.eye(len(matrix), dtype=np.longdouble), vector)
            for _ in range(2):
                vector = vector / np.sqrt(vector @ vector)
                vector = vector - found.T @ (found @ vector)
            vector = vector / np.sqrt(vector @ vector)
        found = np.vstack([found, vector])
    return found


def _whole_numbers(vectors: pd.Series, size: int, steps: int, offset: int) -> np.ndarray:
    """One row of whole numbers per vector, as longs if they fit; short vectors end in zeros."""
    held = np.zeros((len(vectors), size))
    for i, vector in enumerate(vectors):
        held[i, :len(vector)] = vector
    held = np.floor(held * steps)
    if len(held) and np.abs(held).max() >= LONG >> 1:
        return np.array([[int(x) + offset for x in row] for row in held], dtype=object).reshape(held.shape)
    return held.astype(np.int64) + offset


def _products(x: np.ndarray) -> np.ndarray:
    """Sum of the outer products of the rows, exact."""
    most = int(np.abs(x).max()) ** 2 * len(x) if len(x) else 0
    if most < EXACT_DOUBLE:
        wide = x.astype(np.float64)
        return (wide.T @ wide).astype(np.int64)
    return x.T @ x if most < LONG else x.astype(object).T @ x.astype(object)


def _summed(parts: DataFrame) -> dict[tuple[int, int], int]:
    """Sums of (``i``, ``j``, ``part``), whole numbers as text, over all tasks: at most one per pair of dimensions."""
    rows = parts.groupBy("i", "j").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    return {(row["i"], row["j"]): int(row["total"]) for row in rows}


def scatter(vectors: DataFrame, size: int, steps: int, offset: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their entries' sums, and n squared times their covariance, all exact."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for rows in batches:
            # The covariance is that of the numbers without their offset, which are smaller.
            x = _whole_numbers(rows["vector"], size, steps, 0)
            total = total + _products(np.column_stack([x, np.ones(len(x), x.dtype)]))
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "part": [*map(str, total.ravel())]})

    held = _summed(vectors.select("vector").mapInPandas(run, "i int, j int, part string"))
    n = held.get((size, size), 0)
    sums = [held.get((i, size), 0) for i in range(size)]
    matrix = np.array([[n * held.get((i, j), 0) - sums[i] * sums[j] for j in range(size)] for i in range(size)], dtype=object)
    return n, [s + n * offset for s in sums], matrix


def finite(vector: str) -> Column:
    """Not null, with finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


WHITENED = ("id string, component int, n long, deviation long, whitened double, explained double")


def whiten(table: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS, steps: int = STEPS,
           offset: int = OFFSET) -> DataFrame:
    """Every vector's whitened values along the first principal components, one row for each.

    A vector's entries c count as x = floor(steps * c) + offset.  Columns:
    ``id``; ``component``, from 1 by falling variance; ``n``, the vectors;
    ``deviation``, the vector's squared distance from the mean times n squared,
    exact (null beyond a long); ``whitened``, its centred x along the component
    over the standard deviation there; ``explained``, the component's share of
    the variance; ``identity_error``, how far the covariance of all whitened
    values strays from the identity at most.

    Rows whose vector is null or holds null or non-finite entries are left out.
    Shorter vectors count as if they ended in zeros.  Components without variance
    have no whitened values, so equal vectors, a single one or none give no rows.
    """
    vectors = table.select(F.col(id_col).cast("string").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
                           ).where(finite("vector"))
    schema = f"{WHITENED}, identity_error double"
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    spark = table.sparkSession
    n, sums, matrix = scatter(vectors, size, steps, offset) if size else (0, [], np.zeros((0, 0), dtype=object))
    roots, shift = largest_roots(characteristic_polynomial(spark, matrix), components) if size and np.trace(matrix) else ([], 0)
    if not roots:
        return spark.createDataFrame([], schema).withColumn("id", F.col("id").cast(table.schema[id_col].dataType))

    trace = int(np.trace(matrix))
    shares = [root / (trace << shift) for root in roots]
    scaled = np.array([[np.longdouble(int(x)) / np.longdouble(trace) for x in row] for row in matrix])
    exact = [np.longdouble(root) / np.longdouble(trace << shift) for root in roots]
    axes = null_vectors(scaled, exact)
    # Standard deviations are those of n times the entries.
    project = (axes / np.sqrt(np.array(exact) * np.longdouble(trace))[:, None]).astype(np.float64).T
    totals = np.array(sums, dtype=object)

    def centred(rows: pd.Series) -> np.ndarray:
        """n times the distance of each entry from its mean, exact."""
        x = _whole_numbers(rows, size, steps, offset)
        fits = len(x) == 0 or (int(np.abs(x).max()) * n < LONG >> 1)
        return x * n - totals.astype(np.int64) if fits and x.dtype != object else x.astype(object) * n - totals

    def covariance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(roots), len(roots)))
        for rows in batches:
            white = centred(rows["vector"]).astype(np.float64) @ project
            total += white.T @ white
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "part": total.ravel()})

    spread = vectors.select("vector").mapInPandas(covariance, "i int, j int, part double").groupBy("i", "j").agg(F.sum("part"))
    error = max(abs(total / n - (i == j)) for i, j, total in spread.collect())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            far = centred(rows["vector"])
            most = int(np.abs(far).max()) ** 2 * size if len(far) else 0
            squares = (far * far if most < LONG else far.astype(object) ** 2).sum(axis=1)
            deviation = pd.array([int(s) if s < LONG else None for s in squares], dtype="Int64")
            yield pd.DataFrame({
                "id": np.repeat(rows["id"].to_numpy(), len(roots)), "component": np.tile(np.arange(1, len(roots) + 1), len(rows)),
                "n": n, "deviation": deviation.repeat(len(roots)), "whitened": (far.astype(np.float64) @ project).ravel(),
                "explained": np.tile(shares, len(rows))})

    return vectors.mapInPandas(run, WHITENED).withColumn("identity_error", F.lit(float(error))).withColumn(
        "id", F.col("id").cast(table.schema[id_col].dataType))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest principal components of all, with variance one."""
    return whiten(read(spark, base_dir, "embeddings"), "vec_id", "embedding").withColumnRenamed("id", "vec_id")
