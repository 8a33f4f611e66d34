"""Whitening of embeddings with exactly computed principal components.

Vectors are scaled to whole numbers, so their scatter matrix is a sum of whole
numbers that no order of rows or tasks can change.  Its characteristic
polynomial is computed exactly as well: modulo many primes, one Spark task each,
by reduction to Hessenberg form, then put together by Chinese remaindering.  All
its roots are real, so sign changes of the shifted polynomial count the roots
beyond any point, and bisection isolates the largest ones to 100 bits and more.
Inverse iteration in high precision finds the components that belong to them.

The matrix has a row per dimension.  This is meant for tens to a few hundreds of
dimensions and any number of vectors.
"""

from __future__ import annotations

import decimal
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.texts import read_table, stored

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
_ROOT_BITS = 128  # after the point
_DIGITS = 80
_EXACT = 2.0 ** 53
_LARGEST = 2.0 ** 42  # entry, so that sums of products stay below 38 digits
_ROWS = 4096


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the larger one in a tie, else 0."""
    length = F.size(column)
    first = vectors.where(F.col(column).isNotNull()).groupBy(length.alias("k")).count().orderBy(F.desc("count"), F.desc("k")).first()
    return first["k"] if first else 0


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is of the usual length and wholly finite."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) == usual_length(vectors, column)) & ~bad)


def matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors, all of one length, as doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The scaled vectors without the shift, which is added to the sums."""
    return np.floor(SCALE * matrix(batch.column("vector"))).astype(np.int64)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of whole matrices: in doubles while these are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if a.dtype != object and b.dtype != object and most < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def _scatter(batches):
    """A task's sums of the products of all pairs of dimensions, and of 1."""
    total = 0
    for batch in batches:
        x = _whole(batch)
        for at in range(0, len(x), _ROWS):
            one = np.hstack([np.ones((len(x[at:at + _ROWS]), 1), np.int64), x[at:at + _ROWS]])
            total = total + _products(one.T, one)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"row": np.arange(len(total)), "sums": pa.array([[str(v) for v in row] for row in total])})


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows ``n``, sums per dimension and n² times the covariance, all exact, of
    the scaled vectors.  Their sums per task, a row per dimension, are all that
    comes to the driver."""
    parts = vectors.select("vector").mapInArrow(_scatter, "row long, sums array<string>")
    rows = (parts.select("row", F.posexplode("sums").alias("col", "v")).groupBy("row", "col")
            .agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect())
    size = int(max(len(rows), 1) ** 0.5)
    total = np.zeros((size, size), object)
    for r in rows:
        total[r["row"], r["col"]] = int(r["v"])
    n, sums = int(total[0, 0]), total[0, 1:]
    return n, sums + n * SHIFT, n * total[1:, 1:] - np.outer(sums, sums)


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that are certain below three billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(b, odd, n) in (1, n - 1) or any(pow(b, odd << k, n) == n - 1 for k in range(1, twos)) for b in (2, 3, 5, 7))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``p``, that of x^0 first."""
    a, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        pivots = np.flatnonzero(a[k:, k - 1])
        if not len(pivots):
            continue
        swap = k + pivots[0]
        a[[k, swap]] = a[[swap, k]]
        a[:, [k, swap]] = a[:, [swap, k]]
        factor = a[k + 1:, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1:] = (a[k + 1:] - factor[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1:] * factor % p).sum(axis=1)) % p
    polynomials = np.zeros((size + 1, size + 1), np.int64)  # of the leading blocks
    polynomials[0, 0] = 1
    for k in range(size):
        weights, below = np.zeros(k + 1, np.int64), 1
        for row in range(k, -1, -1):
            weights[row] = a[row, k] * below % p
            below = below * int(a[row, row - 1]) % p if row else 0
        last = -(weights[:, None] * polynomials[:k + 1] % p).sum(axis=0)
        last[1:] += polynomials[k, :-1]
        polynomials[k + 1] = last % p
    return polynomials[size]


def characteristic_polynomial(spark, scatter: np.ndarray) -> list[int]:
    """The exact coefficients of det(x - scatter), that of x^0 first."""
    size = len(scatter)
    mean = sum(int(scatter[i, i]) for i in range(size)) // size + 2
    primes, bits, p = [], size * mean.bit_length() + 2, 2 ** 31
    while bits > 0:  # beyond the sum of all coefficients, with their signs
        p -= 1
        if _is_prime(p):
            primes.append(p)
            bits -= 30
    shared = spark.sparkContext.broadcast(scatter)

    def remainders(batches):
        for batch in batches:
            found = [polynomial_modulo(shared.value, q).tolist() for q in batch.column("p").to_pylist()]
            yield pa.record_batch({"p": batch.column("p"), "c": pa.array(found, pa.list_(pa.int64()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(q,) for q in primes], "p long").repartition(tasks).mapInArrow(remainders, "p long, c array<long>")
    modulus, value = 1, [0] * (size + 1)
    for r in rows.collect():
        inverse = pow(modulus, -1, r["p"])
        value = [v + modulus * ((c - v) * inverse % r["p"]) for v, c in zip(value, r["c"])]
        modulus *= r["p"]
    return [v - modulus if v > modulus // 2 else v for v in value]


def _beyond(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``, if all are real: the sign changes of the
    polynomial shifted by ``x``."""
    c = list(polynomial)
    for k in range(len(c) - 1):
        for i in range(len(c) - 2, k - 1, -1):
            c[i] += x * c[i + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[decimal.Decimal]:
    """The ``count`` largest positive roots, repeated ones as often as they are."""
    degree = len(polynomial) - 1
    scaled = [c << (_ROOT_BITS * (degree - k)) for k, c in enumerate(polynomial)]
    top = 1 << (max(abs(scaled[-2]), 1).bit_length() + 1)  # above the sum of the roots
    positive = _beyond(scaled, 0)
    found = []
    for rank in range(min(count, positive)):
        low, high, alone = 0, top, False
        below = above = None
        while high - low > 1:
            middle = (low + high) // 2
            if alone:  # its sign changes only once in between
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                beyond = rank + 1 if (value > 0) == (rank % 2 == 1) and value else rank
            else:
                beyond = _beyond(scaled, middle)
            if beyond > rank:
                low, below = middle, beyond
            else:
                high, above = middle, beyond
            alone = below == rank + 1 and above == rank
        found.append(decimal.Decimal(high) / (1 << _ROOT_BITS))
    return found


def _null_vector(scatter: np.ndarray, root: decimal.Decimal, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector that ``scatter - root`` all but annuls, at right angles to
    ``others``."""
    size = len(scatter)
    a = np.array([[decimal.Decimal(int(v)) for v in row] for row in scatter], object)
    a[np.arange(size), np.arange(size)] -= root
    tiny = (abs(root) + 1) * decimal.Decimal(10) ** (-_DIGITS // 2)
    order = np.arange(size)
    for k in range(size):
        best = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
    v = np.array([decimal.Decimal(1) + decimal.Decimal(i * i % 97) / 89 for i in range(size)], object)
    for _ in range(4):
        v = v[order]
        for k in range(size):
            v[k] -= a[k, :k] @ v[:k] if k else 0
        for k in range(size - 1, -1, -1):
            v[k] = (v[k] - (a[k, k + 1:] @ v[k + 1:] if k < size - 1 else 0)) / a[k, k]
        for o in others:
            v = v - o * (o @ v)
        v = v / (v @ v).sqrt()
    return v


def principal_components(spark, n: int, scatter: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues of the covariance, their share in its trace and the unit
    eigenvectors, a column each, for the ``count`` largest that aren't zero."""
    with decimal.localcontext(decimal.Context(prec=_DIGITS)):
        roots = largest_roots(characteristic_polynomial(spark, scatter), count) if len(scatter) else []
        trace = sum(int(scatter[i, i]) for i in range(len(scatter)))
        vectors: list[np.ndarray] = []
        for root in roots:
            vectors.append(_null_vector(scatter, root, vectors))
        return (np.array([float(r / n / n) for r in roots]), np.array([float(r / trace) for r in roots]),
                np.array(vectors, object).astype(np.float64).reshape(len(roots), len(scatter)).T)


def whiten(embeddings: DataFrame, id_column: str, vector_column: str, count: int = COMPONENTS) -> DataFrame:
    """The vectors along their ``count`` main components, each with variance 1.

    One row per vector and ``component`` (from 1): the id, ``n`` (vectors fitted),
    ``deviation`` (n² times the squared distance from the mean of the scaled
    vectors, exact), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error``, the largest difference between the covariance of
    ``whitened`` and the identity, measured on the result.

    Vectors that are null, hold null or non-finite entries, entries of four
    trillion or more, or have another length than most are left out.  A deviation
    of more than 38 digits is null.  Repeated rows each count and each get a result.
    Components without variance are left out, so equal vectors and an empty
    table give no rows.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = finite_vectors(rows, "vector").where(F.forall("vector", lambda c: F.abs(c) < _LARGEST))
    n, sums, spread = scatter(rows)
    values, explained, components = principal_components(spark, n, spread, count)
    shared = spark.sparkContext.broadcast((n, sums, components / np.sqrt(values) if len(values) else components))

    def project(batches):
        n, sums, axes = shared.value
        for batch in batches:
            x = _whole(batch)
            small = n * (float(np.abs(x).max(initial=0)) + SHIFT) < 2.0 ** 62
            apart = n * (x + SHIFT) - sums.astype(np.int64) if small else n * (x.astype(object) + SHIFT) - sums
            near = small and float(np.abs(apart).max(initial=0)) ** 2 * max(apart.shape[1], 1) < 2.0 ** 62
            squares = ((apart if near else apart.astype(object)) ** 2).sum(axis=1)
            out = (apart.astype(np.float64) / n) @ axes
            yield pa.record_batch({"id": batch.column("id"), "deviation": pa.array([str(v) for v in squares], pa.string()),
                                   "w": pa.array(out.tolist(), pa.list_(pa.float64()))})

    if not len(values):
        rows = rows.limit(0)
    projected = stored(rows.mapInArrow(project, f"id {kind}, deviation string, w array<double>"), "whitened")
    k = len(values)
    products = [F.avg(F.get("w", i) * F.get("w", j)).alias(f"p{i}_{j}") for i in range(k) for j in range(i + 1)]
    means = [F.avg(F.get("w", i)).alias(f"m{i}") for i in range(k)]
    measured = projected.agg(F.count("*"), *products, *means).first()
    error = max((abs(measured[f"p{i}_{j}"] - measured[f"m{i}"] * measured[f"m{j}"] - (i == j)) for i in range(k) for j in range(i + 1)),
                default=None)
    shares = F.array(*map(F.lit, map(float, explained))).cast("array<double>")
    return (projected.select("id", "deviation", F.posexplode("w").alias("component", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("component") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened",
                    F.get(shares, F.col("component")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))


def whiten_embeddings_job(spark, root: str) -> DataFrame:
    """The ``embeddings`` table whitened; a deviation beyond 64 bits is null."""
    found = whiten(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
