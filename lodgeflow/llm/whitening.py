"""Whitened principal components of embeddings, from exact integer arithmetic.

Entries are quantised to 1/64, so that sums of products over any number of vectors
are exact integers.  Each distinct vector counts once.  With n vectors, the scatter
matrix is n^2 times their covariance and has integer entries.  Its characteristic
polynomial is computed modulo many primes, by reduction to Hessenberg form, and put
together by Chinese remaindering.  All of its roots are real, so the signs of a shifted
polynomial's coefficients count the roots above any number exactly.  Bisection by this
count isolates the largest roots to ``ROOT_BITS`` bits behind the point.  Inverse
iteration with that many digits then gives each root's null space, the components.

Spark sums the products, spreads the primes and the roots over tasks, and projects the
vectors.  The driver holds a few matrices of the vectors' width and no rows.

Odd rows: vectors that are null, or hold a null, non-finite or enormous entry (2^56 or
more), are left out, and so are those whose length is not the most frequent one.  Only
components with a variance above zero exist; an embedding without any gives no rows.
Roots that agree to ``ROOT_BITS`` bits are one root, with an orthonormal basis of its space.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import written

COMPONENTS = 16
STEPS = 64
OFFSET = 1_000_000
ROOT_BITS = 100
_LIMB_BITS = 20
_PART_BITS = 40
_ROWS_AT_ONCE = 1 << 12


def quantised(vector: Column) -> Column:
    """The vector in whole steps of 1/64 above the offset; null if an entry cannot be used."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    unusable = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= float(1 << 56)))
    return F.when(~unusable, F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + OFFSET))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch without their offset."""
    flat = batch.column("x").flatten().to_numpy()
    return flat.reshape(len(batch), -1) - OFFSET if len(batch) else np.zeros((0, 0), dtype=np.int64)


def products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns, as Python integers.

    Entries are cut into limbs so small that sums of their products are exact in doubles.
    """
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for first in range(0, len(rows), _ROWS_AT_ONCE):
        part, limbs = rows[first:first + _ROWS_AT_ONCE], []
        while np.abs(part).max(initial=0) >= 1 << _LIMB_BITS:
            limbs.append((part & ((1 << _LIMB_BITS) - 1)).astype(float))
            part = part >> _LIMB_BITS
        limbs.append(part.astype(float))
        for i, a in enumerate(limbs):
            for k, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << _LIMB_BITS * (i + k)
    return total


def scatter(fit: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums, and n times the sums of products less the products of sums."""
    cells = [(i, k) for i in range(width + 1) for k in range(i, width + 1)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1,) * 2, dtype=object)
        for batch in batches:
            rows = _matrix(batch)
            if len(rows):
                total += products(np.hstack([rows, np.ones((len(rows), 1), dtype=np.int64)]))
        # Integers of any size travel in parts that Spark can add up.
        out = []
        for cell, (i, k) in enumerate(cells):
            value, part = int(total[i, k]), 0
            while value not in (0, -1):
                out.append((cell, part, value & ((1 << _PART_BITS) - 1)))
                value, part = value >> _PART_BITS, part + 1
            out.append((cell, part, value))
        yield pa.RecordBatch.from_pydict(dict(zip(["cell", "part", "value"], map(list, zip(*out, strict=True)), strict=True)))

    sums = np.zeros((width + 1,) * 2, dtype=object)
    for row in fit.mapInArrow(add, "cell long, part long, value long").groupBy("cell", "part").agg(F.sum("value").alias("value")).collect():
        i, k = cells[row.cell]
        sums[i, k] += row.value << _PART_BITS * row.part
    sums = sums + np.triu(sums, 1).T
    n, totals = int(sums[width, width]), sums[:width, width]
    return n, totals, n * sums[:width, :width] - np.outer(totals, totals)


def _primes(count: int) -> list[int]:
    """The largest primes below 2^31."""
    small = [p for p in range(3, 46_341, 2) if all(p % q for q in range(3, math.isqrt(p) + 1, 2))]
    found, first = [], (1 << 31) - 1
    while len(found) < count:
        width = 1 << 14
        odd = np.arange(first, first - 2 * width, -2)
        prime = np.ones(width, dtype=bool)
        for p in small:
            prime &= odd % p != 0
        found += odd[prime].tolist()
        first -= 2 * width
    return found[:count]


def characteristic_residues(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p``, lowest first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        rows = np.flatnonzero(h[k:, k - 1])
        if not len(rows):
            continue
        at = k + int(rows[0])
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    # The polynomial of each leading block, from those of the smaller ones.
    found = np.zeros((d + 1, d + 1), dtype=np.int64)
    found[0, 0] = 1
    for k in range(1, d + 1):
        found[k, 1:] = found[k - 1, :-1]
        weight, chain = np.zeros(k, dtype=np.int64), 1
        for i in range(k - 1, -1, -1):
            weight[i] = int(h[i, k - 1]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        found[k] = (found[k] - (weight[:, None] * found[:k] % p).sum(axis=0)) % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix) for a positive semi-definite matrix, lowest first."""
    width = len(matrix)
    mean = int(np.trace(matrix)) // width + 2
    # No coefficient exceeds (1 + mean root)^width.
    primes = _primes(width * mean.bit_length() // 30 + 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [primes[k] for k in batch.column("id").to_pylist()]
            yield pa.RecordBatch.from_pydict({"p": pa.array(chosen, pa.int64()), "residues": pa.array(
                [characteristic_residues(matrix, p).tolist() for p in chosen], pa.list_(pa.int64()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    value, modulus = [0] * (width + 1), 1
    for row in spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "p long, residues array<long>").collect():
        inverse = pow(modulus, -1, row.p)
        value = [v + modulus * ((r - v) * inverse % row.p) for v, r in zip(value, row.residues, strict=True)]
        modulus *= row.p
    return [v - modulus if 2 * v > modulus else v for v in value]


def roots_above(polynomial: list[int], bound: int, bits: int = 0) -> int:
    """How many roots of a real-rooted polynomial exceed ``bound`` / 2^bits."""
    degree = len(polynomial) - 1
    shifted = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    for i in range(degree):
        for k in range(degree - 1, i - 1, -1):
            shifted[k] += bound * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def _sign(polynomial: list[int], at: int, bits: int) -> int:
    value = 0
    for power, c in enumerate(reversed(polynomial)):
        value = value * at + (c << bits * power)
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots, times 2^ROOT_BITS, with their multiplicities."""
    top = 1
    while roots_above(polynomial, top):
        top *= 2
    found, waiting = [], [(0, top, 0, roots_above(polynomial, 0), 0)]
    while waiting and sum(n for _, n in found) < count:
        low, high, above, reach, bits = waiting.pop()
        if reach == above:
            continue
        if reach - above == 1:
            # A single root: the polynomial changes its sign there.
            low, high = low << ROOT_BITS - bits, high << ROOT_BITS - bits
            side = _sign(polynomial, high, ROOT_BITS)
            while side and high - low > 1:
                middle = (low + high) // 2
                if _sign(polynomial, middle, ROOT_BITS) in (side, 0):
                    high = middle
                else:
                    low = middle
            found.append((high, 1))
        elif high - low == 1 and bits == ROOT_BITS:
            found.append((high, reach - above))
        else:
            if high - low == 1:
                step = min(8, ROOT_BITS - bits)
                low, high, bits = low << step, high << step, bits + step
            middle = (low + high) // 2
            n = roots_above(polynomial, middle, bits)
            waiting += [(low, middle, n, reach, bits), (middle, high, above, n, bits)]
    return found


def null_space(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """An orthonormal basis of the ``count``-fold root's space, as rows of doubles."""
    width = len(matrix)
    digits = len(str(int(np.trace(matrix)))) + ROOT_BITS
    with decimal.localcontext(decimal.Context(prec=digits, Emin=-10**6, Emax=10**6)):
        shifted = np.array([[Decimal(int(x)) for x in row] for row in matrix], dtype=object)
        tiny = Decimal(10) ** -digits
        shifted[np.diag_indices(width)] -= Decimal(root) / (1 << ROOT_BITS)
        start = np.random.default_rng(7).integers(1, 1000, size=(width, count))
        basis = np.array([[Decimal(int(x)) for x in row] for row in start], dtype=object)
        order, factors = np.arange(width), []
        for k in range(width):
            at = k + int(np.argmax(np.abs(shifted[k:, k])))
            shifted[[k, at]], order[[k, at]] = shifted[[at, k]], order[[at, k]]
            shifted[k, k] = shifted[k, k] or tiny
            factors.append(shifted[k + 1:, k] / shifted[k, k])
            shifted[k + 1:, k:] -= np.outer(factors[k], shifted[k, k:])
            # Rows that move later take their earlier factors along.
            if at != k:
                for j in range(k):
                    factors[j][[k - j - 1, at - j - 1]] = factors[j][[at - j - 1, k - j - 1]]
        for _ in range(3):
            basis = basis[order]
            for k in range(width):
                basis[k + 1:] -= np.outer(factors[k], basis[k])
            for k in range(width - 1, -1, -1):
                basis[k] = (basis[k] - shifted[k, k + 1:] @ basis[k + 1:]) / shifted[k, k]
            for k in range(count):
                basis[:, k] /= np.abs(basis[:, k]).max()
                for j in range(k):
                    basis[:, k] -= basis[:, j] * (basis[:, j] @ basis[:, k])
                basis[:, k] /= (basis[:, k] @ basis[:, k]).sqrt()
        out = basis.T.astype(float)
    lead = out[np.arange(count), np.abs(out).argmax(axis=1)]
    return out * np.sign(lead)[:, None]


@dataclass
class Whitening:
    """What is learned from embeddings: projections, and each component's share of the variance."""

    n: int
    sums: np.ndarray        # of the vectors without their offset
    directions: np.ndarray  # one row a component, scaled for n times the centred vectors
    explained: list[float]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """n times each vector less the sums, exactly."""
        largest = max(int(np.abs(rows).max(initial=0)) * self.n, max(map(abs, self.sums.tolist()), default=0))
        kind = np.int64 if largest < 1 << 61 else object
        return rows.astype(kind) * self.n - self.sums.astype(kind)


def fit_whitening(fit: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Learn the components of distinct quantised vectors ``x`` of one ``width``."""
    spark = fit.sparkSession
    n, sums, matrix = scatter(fit, width)
    trace = int(np.trace(matrix))
    if not trace:
        return Whitening(n, sums, np.zeros((0, width)), [])
    roots = largest_roots(characteristic_polynomial(spark, matrix), min(components, width))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column("id").to_pylist():
                basis = null_space(matrix, *roots[k])
                yield pa.RecordBatch.from_pydict({"k": [k] * len(basis), "direction": basis.tolist()})

    rows = sorted(spark.range(0, len(roots), 1, len(roots)).mapInArrow(solve, "k long, direction array<double>").collect(), key=lambda r: r.k)
    rows = rows[:components]
    values = [roots[row.k][0] / (1 << ROOT_BITS) for row in rows]
    directions = np.array([np.array(row.direction) / math.sqrt(value) for row, value in zip(rows, values, strict=True)])
    return Whitening(n, sums, directions, [value / trace for value in values])


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest entry of the fit vectors' whitened covariance less the identity."""
    size = len(model.directions)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                white = model.centred(_matrix(batch)).astype(float) @ model.directions.T
                white = np.hstack([white, np.ones((len(white), 1))])
                total += white.T @ white
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    rows = fit.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((size + 1) ** 2)
    total[[r.cell for r in rows]] = [r.value for r in rows]
    total = total.reshape(size + 1, size + 1) / model.n
    return float(np.abs(total[:size, :size] - np.outer(total[size, :size], total[size, :size]) - np.eye(size)).max())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``embeddings`` (vec_id, embedding) and component.

    ``deviation`` is the sum of the squares of n times the centred entries; it is null
    beyond 38 digits.  ``explained`` is the component's share of the variance.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select("vec_id", quantised(F.col("embedding")).alias("x")).filter(F.size("x") > 0)
    fit = written(vectors.select("x").distinct(), "distinct-vectors")
    sizes = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if sizes is None:
        return spark.createDataFrame([], schema)
    fit = fit.filter(F.size("x") == sizes.width)
    model = fit_whitening(fit, sizes.width, components)
    if not model.explained:
        return spark.createDataFrame([], schema)
    error = identity_error(fit, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            centred = model.centred(_matrix(batch))
            white = centred.astype(float) @ model.directions.T
            if centred.dtype == object or np.abs(centred).max() ** 2 * centred.shape[1] >= 1 << 62 or np.abs(centred).max() >= 1 << 31:
                total = (centred.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([Decimal(int(x)) if x < 10**38 else None for x in total], pa.decimal128(38, 0))
            else:
                deviation = pa.array((centred ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, white.size + 1, white.shape[1]), pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "deviation": deviation, "white": lists})

    shares = F.array(*[F.lit(x) for x in model.explained])
    return (vectors.filter(F.size("x") == sizes.width)
            .mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), white array<double>")
            .select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
