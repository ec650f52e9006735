"""Whitening of embeddings: main components with unit variance, without ever forming the covariance matrix.

The leading eigenvectors come from subspace iteration. Each pass over the vectors multiplies their covariance V by a few
columns. A Chebyshev polynomial of V, built up pass by pass, damps the part of the spectrum that isn't wanted; what is left
is made orthonormal (QR) and turned into eigenvectors within the subspace (Rayleigh-Ritz), until V v = e v holds as exactly
as doubles allow.

Entries are put on a grid of whole numbers first. Sums and distances from the mean are then exact, however Spark deals out
the rows, and a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proculus.session import ensure_checkpoint_dir

#: Vectors in one packed row; few enough for sums of squares to fit a long.
_PACKED = 1024
#: Passes that find the ends of the spectrum, and passes of one filter.
_PROBES, _DEGREE = 10, 12
#: Error of an eigenvector, as a share of the largest eigenvalue, at which it counts as exact.
_EXACT = 3e-14
#: Logarithm of how much more a filter may raise the largest eigenvalue than the smallest wanted one.
_OUTGROWN = 25.0
#: Share of the largest eigenvalue below which a direction counts as having no variance.
_FLAT = 1e-10


def _packed(rows: DataFrame, id_type: str, steps: float) -> DataFrame:
    """Rows (id, vector) as few rows (ids, grid): whole numbers of many vectors in one binary value."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _PACKED):
                part = batch.slice(at, _PACKED)
                grid = np.floor(part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps)
                if len(grid) and np.abs(grid).max() >= 2**50:
                    raise ValueError(f"vectors hold entries beyond {2**50 / steps:g}, too large for a grid of 1/{steps:g}")
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0))
                yield pa.RecordBatch.from_arrays([ids, pa.array([grid.astype(np.int64).tobytes()], pa.binary())], ["ids", "grid"])

    return rows.mapInArrow(pack, f"ids array<{id_type}>, grid binary")


def _added(packed: DataFrame, cells_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of a table of doubles that cells_of works out for some of the vectors. Spark adds the tasks' tables cell by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for grid in batch.column(0).to_pylist():
                cells = cells_of(np.frombuffer(grid, dtype=np.int64).reshape(-1, width)).ravel()
                total = cells if total is None else total + cells
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = packed.select("grid").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells["value"].to_numpy()[np.argsort(cells["cell"].to_numpy())]


def _exact_sums(packed: DataFrame, width: int) -> tuple[int, list[int], list[int]]:
    """How many vectors there are, and for each dimension the sum and the sum of squares."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0).to_pylist():
                grid = np.frombuffer(raw, dtype=np.int64).reshape(-1, width)
                # Squares as sums of products of halves, so that none overflows a long.
                high, low = grid >> 26, grid & ((1 << 26) - 1)
                sums = [grid, high * high, high * low, low * low]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(np.full(width, len(grid))), *(pa.array(s.sum(0)) for s in sums)], ["cell", "n", "sum", "hh", "hl", "ll"])

    wide = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    rows = packed.select("grid").mapInArrow(add, "cell long, n long, sum long, hh long, hl long, ll long").groupBy("cell").agg(*map(wide, ["n", "sum", "hh", "hl", "ll"])).orderBy("cell").collect()
    return int(rows[0].n), [int(r["sum"]) for r in rows], [(int(r.hh) << 52) + (int(r.hl) << 27) + int(r.ll) for r in rows]


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, *, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors (columns) of a symmetric matrix without negative eigenvalues.

    times multiplies the matrix by some columns. The subspace is half as large again as what is wanted, which speeds up
    convergence. It ends once residuals are at the limit of double precision, or no longer fall there.
    """
    random = np.random.default_rng(0)
    block = min(width, wanted + max(8, wanted // 2))
    basis = np.linalg.qr(random.normal(size=(width, block)))[0]
    lowest = 0.0
    if block < width:
        # A few Lanczos steps show where the spectrum begins.
        steps, turned = [np.linalg.qr(random.normal(size=(width, 1)))[0][:, 0]], []
        for _ in range(min(_PROBES, width - 1)):
            turned.append(times(steps[-1][:, None])[:, 0])
            rest = turned[-1].copy()
            for _ in range(2):
                rest -= np.array(steps).T @ (np.array(steps) @ rest)
            if np.linalg.norm(rest) <= 1e-12 * np.linalg.norm(turned[0]):
                break
            steps.append(rest / np.linalg.norm(rest))
        small = np.array(steps[: len(turned)]) @ np.array(turned).T
        values, vectors = np.linalg.eigh((small + small.T) / 2)
        lowest = max(0.0, values[0] - np.linalg.norm(rest) * abs(vectors[-1, 0]))

    image, before = times(basis), np.inf
    for _ in range(rounds):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        off = np.linalg.norm(image - basis * values, axis=0)[:wanted] / values[0]
        if block == width or off.max() <= _EXACT or before / 4 < off.max() <= 1e-12:
            break
        before = off.max()
        # Leading vectors that are exact stay as they are, and what filtering brings back of them is taken out again.
        done = int(np.argmax(off > _EXACT))
        kept, columns, product = basis[:, :done], basis[:, done:], image[:, done:]
        centre, half = (values[-1] + lowest) / 2, max((values[-1] - lowest) / 2, 1e-12 * values[0])
        scale = first = half / (values[done] - centre)
        # The largest value must not outgrow the smallest wanted one so far that rounding hides the latter.
        growth = np.arccosh(np.maximum(1, (values[[done, wanted - 1]] - centre) / half))
        degree = int(np.clip(_OUTGROWN / max(growth[0] - growth[1], 1e-9), 2, _DEGREE))
        last, columns = columns, (product - centre * columns) * (first / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            last, columns = columns, (times(columns) - centre * columns) * (2 * following / half) - scale * following * last
            columns -= kept @ (kept.T @ columns)
            scale = following
        columns = np.linalg.qr(np.hstack([kept, columns]))[0][:, done:]
        basis, image = np.hstack([kept, columns]), np.hstack([image[:, :done], times(columns)])
    else:
        raise ArithmeticError(f"eigenvectors are only exact to {off.max():.1e} after {rounds} rounds")
    wanted = min(wanted, int((values > _FLAT * values[0]).sum()))
    vectors = basis[:, :wanted]
    return values[:wanted], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(wanted)])


def whiten(vectors: DataFrame, id_col: str, vector_col: str, *, components: int = 32, steps: float = 64) -> DataFrame:
    """One row for each vector and component: id_col, component (from 1), n, deviation, whitened, explained, identity_error.

    Entries count in whole steps (floor(steps * entry)). n is the number of vectors. deviation is n² times the squared
    distance from the mean, exact, or NULL where a long can't hold it. whitened is the distance from the mean along the
    component over its standard deviation; explained is the component's share of the whole variance. identity_error is
    the largest entry by which the covariance of all whitened vectors differs from the identity, measured in a last pass.

    Vectors that are NULL, empty, hold a NULL or a value that isn't finite, or are shorter than the longest take no part.
    Rows that repeat an id, or have none, each count and each have their rows. Directions without variance are no
    components, so equal vectors, a single one or none give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    valid = rows.where("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    id_type = rows.schema["id"].dataType.simpleString()
    shape = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = valid.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], shape)
    # Written once in a compact form, since every pass reads all of it.
    packed = _packed(valid.where(F.size("vector") == width), id_type, steps).checkpoint()
    n, sums, squares = _exact_sums(packed, width)
    spread = sum(n * q - s * s for q, s in zip(squares, sums))
    if not spread:
        return spark.createDataFrame([], shape)
    # n * x - sum is right even where its parts overflow, because the excess cancels out.
    wrapped = np.array([s % 2**64 for s in sums], dtype=np.uint64).view(np.int64)
    apart = lambda grid: grid * np.int64(n) - wrapped

    def times(columns: np.ndarray) -> np.ndarray:
        def product(grid: np.ndarray) -> np.ndarray:
            centred = apart(grid) / n
            return centred.T @ (centred @ columns)

        return _added(packed, product, width).reshape(columns.shape) / n

    values, axes = leading_eigenpairs(times, width, min(components, width))
    shares = values / (spread / n**2)
    axes = axes / np.sqrt(values)

    def gram(grid: np.ndarray) -> np.ndarray:
        white = apart(grid) / n @ axes
        return white.T @ white

    error = float(np.abs(_added(packed, gram, width).reshape(len(values), -1) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, raw in zip(batch.column(0), batch.column(1).to_pylist()):
                far = apart(np.frombuffer(raw, dtype=np.int64).reshape(-1, width))
                size, many = len(far), len(values)
                fits = (far.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
                columns = [
                    ids.values.take(pa.array(np.repeat(np.arange(size), many))),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * many, n)),
                    pa.array(np.repeat((far * far).sum(1), many), mask=np.repeat(~fits, many)),
                    pa.array((far / n @ axes).ravel()),
                    pa.array(np.tile(shares, size)),
                    pa.array(np.full(size * many, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.mapInArrow(project, shape)
