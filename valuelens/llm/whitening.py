"""Whiten embeddings: rotate and scale them so that their components are uncorrelated and have variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.common import written

#: An entry c becomes the integer floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this have no integer of 64 bits.
LARGEST = 2.0**52
#: Integers up to this can be squared and added up in 64 bits for 60,000 rows.
SMALL = 1 << 22
BLOCK = 4096


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project each row of ``vectors(vec_id, embedding)`` on the ``components`` directions of most variance.

    Entries count as integers, so that sums are exact: c becomes floor(1024 c) + 100000.
    Returns for each row and component (numbered from 1 by falling variance)
    ``vec_id, component, n`` (rows that were fitted, all of them) ``, deviation`` (sum over the dimensions of
    (n x - S)^2, with S the dimension's sum; null where 64 bits can't hold it) ``, whitened, explained``
    (the component's share of all variance) ``, identity_error`` (how far the covariance of
    ``whitened`` is from the identity, at most) and ``exact_deviation``, a decimal.

    Rows are left out if their vector is null, empty or of another length than most
    (the longer one if two are equally common), or has an entry that is null, not finite or beyond 2**52.
    Directions without variance have no component, so equal vectors and a single vector give no
    rows, as does an empty table. Repeated rows count each time; other columns are ignored.

    The covariance comes from variances alone: that of the sum of two dimensions is
    both variances and twice the covariance. So tasks add up squares, exactly, for
    every dimension and every sum of two.
    """
    entry_ok = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    usable = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & entry_ok)
    lengths = usable.groupBy(F.size("embedding").alias("dims")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    if common is None:
        return _result(usable.limit(0).select("vec_id", F.array().cast("array<double>").alias("w"),
                                              F.lit(0).cast("decimal(38,0)").alias("exact")), 0, [], 0.0)
    usable, n = usable.where(F.size("embedding") == common["dims"]), common["n"]
    sums = _totals(usable, _sums)
    centre = np.array([round(s / n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    covariance = covariance_from_squares(_totals(usable, _squares, centre), rest, n)
    values, directions = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-values)[:components] if values[i] > len(values) * np.finfo(float).eps * values.max()]
    projection = directions[:, kept] / np.sqrt(values[kept])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shift = np.array(rest, np.float64) / n
        for rows in batches:
            y = _integers(rows["embedding"]) - centre
            exact = [_deviation(v, rest, n) for v in y.tolist()]
            yield pd.DataFrame({"vec_id": rows["vec_id"], "w": list((y - shift) @ projection), "exact": exact})

    # A result of this kind is read twice: for its covariance and as rows.
    projected = written(usable.mapInPandas(run, "vec_id long, w array<double>, exact decimal(38,0)"), "whitened")
    pairs = [(i, j) for i in range(len(kept)) for j in range(i + 1)]
    products = [F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]
    found = projected.agg(*(p.alias(f"c{k}") for k, p in enumerate(products))).first() if pairs else ()
    error = max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs)), default=0.0)
    return _result(projected, n, [float(values[i] / np.trace(covariance)) for i in kept], error)


def covariance_from_squares(squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """The covariance matrix, each entry rounded once.

    ``squares`` holds, for i and each j from i on, the sum of (y_i + y_j)^2 over ``n`` rows
    (of y_i^2 where i = j), and ``rest`` the sums of y, which remain because y is centred on a whole number.
    """
    dims = len(rest)
    pairs = [(i, j) for i in range(dims) for j in range(i, dims)]
    # n^2 times each variance
    spread = {(i, j): n * s - (rest[i] + (rest[j] if i != j else 0))**2 for (i, j), s in zip(pairs, squares)}
    out = np.empty((dims, dims))
    for i, j in pairs:
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        out[i, j] = out[j, i] = twice / (2 * n * n)
    return out


def _integers(embeddings: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.stack(embeddings.to_list()).astype(np.float64)).astype(np.int64) + SHIFT


def _sums(x: np.ndarray) -> np.ndarray:
    return x.astype(object).sum(axis=0) if np.abs(x).max() > SMALL else x.sum(axis=0)


def _squares(y: np.ndarray) -> np.ndarray:
    y = y.astype(object) if np.abs(y).max() > SMALL else y
    rows = []
    for i in range(y.shape[1]):
        both = y[:, i:] + y[:, i:i + 1]
        both[:, 0] = y[:, i]
        rows.append((both * both).sum(axis=0))
    return np.concatenate(rows)


def _totals(vectors: DataFrame, of, centre: np.ndarray | int = 0) -> list[int]:
    """The exact sum over all vectors of each entry of ``of(integers - centre)``, whose length depends on the dimensions alone."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for rows in batches:
            for at in range(0, len(rows), BLOCK):
                total = total + of(_integers(rows["embedding"][at:at + BLOCK]) - centre).astype(object)
        if not isinstance(total, int):
            yield pd.DataFrame({"entry": range(len(total)), "total": [Decimal(int(t)) for t in total]})

    parts = vectors.select("embedding").mapInPandas(run, "entry int, total decimal(38,0)")
    return [int(r["total"]) for r in parts.groupBy("entry").agg(F.sum("total").alias("total")).orderBy("entry").collect()]


def _deviation(y: list[int], rest: list[int], n: int) -> Decimal:
    return Decimal(sum((n * v - r)**2 for v, r in zip(y, rest)))


def _result(projected: DataFrame, n: int, shares: list[float], error: float) -> DataFrame:
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return projected.select("vec_id", "exact", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(exact AS long)").alias("deviation"), "whitened", explained[F.col("at")].alias("explained"),
        F.lit(float(error)).alias("identity_error"), F.col("exact").alias("exact_deviation"))
