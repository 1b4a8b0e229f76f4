"""The dominant market factor: the leading singular pair of the symbol-by-window return matrix X.

The number of symbols grows with the data, but the number of windows only with the time range, so subspace iteration
runs in window space. In each iteration, tasks multiply a small basis by X'X for their own symbols and the partial
products are summed. With few windows, the basis spans the whole space and the first iteration is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    size,
    transform,
)

from tapewise.operators.market import collect_return_series
from tapewise.plans.lineage import materialize

# The basis is broadcast, so its width is reduced to fit this many elements. The limit allows 39 years of windows.
MAX_BASIS_CELLS = 2**22
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


def compute_factor_loadings(
    ticks: DataFrame,
    instruments: DataFrame,
    max_return: float = 0.05,
    basis_size: int = 256,
) -> DataFrame:
    """Compute each listed symbol's loading on the leading factor and the share of squared returns the factor explains.

    Returns are clipped to +/- ``max_return`` and missing returns are treated as 0. The loadings have unit norm and a
    non-negative sum; they are null if no price changes.
    """
    clipped_returns = transform(
        "changes",
        lambda change: greatest(least(change, lit(max_return)), lit(-max_return)),
    )
    series = materialize(
        collect_return_series(ticks)
        .join(instruments, "symbol", "left_semi")
        .withColumn("changes", clipped_returns)
    )
    returns = series.select("symbol", inline(arrays_zip("windows", "changes"))).toDF(
        "symbol", "window", "change"
    )
    window_sum_squares = returns.groupBy("window").agg(
        F.sum(col("change") ** 2).alias("energy")
    )
    window_sum_squares = (
        window_sum_squares.limit(MAX_BASIS_CELLS + 1).toArrow().sort_by("window")
    )
    if len(window_sum_squares) > MAX_BASIS_CELLS:
        raise ValueError(
            f"the history has more than {MAX_BASIS_CELLS} windows; analyse it period by period"
        )
    windows = window_sum_squares["window"].to_numpy()
    total_sum_squares = float(window_sum_squares["energy"].to_numpy().sum())
    if not total_sum_squares:
        null_double = lit(None).cast("double")
        counts = series.select(
            "symbol", size("windows").cast("bigint").alias("return_count")
        )
        return counts.withColumns(
            {"loading": null_double, "explained_share": null_double}
        )

    eigenvalue, eigenvector = _leading_eigenpair(
        series, windows, min(basis_size, MAX_BASIS_CELLS // len(windows))
    )
    factor = ticks.sparkSession.createDataFrame(
        pa.table({"window": windows, "weight": eigenvector / eigenvalue**0.5})
    )
    weighted_returns = returns.join(factor, "window").withColumn(
        "part", col("change") * col("weight")
    )
    sign = -1 if weighted_returns.agg(F.sum("part")).first()[0] < 0 else 1
    return weighted_returns.groupBy("symbol").agg(
        count("*").alias("return_count"),
        (sign * F.sum("part")).alias("loading"),
        lit(eigenvalue / total_sum_squares).alias("explained_share"),
    )


def _leading_eigenpair(
    series: DataFrame, windows: np.ndarray, basis_size: int
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of X'X and its eigenvector by subspace iteration."""
    product = np.random.default_rng(0).standard_normal(
        (len(windows), min(basis_size, len(windows)))
    )
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = _gram_product(series, windows, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = float(eigenvalues[-1])
        eigenvector = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * eigenvector)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, eigenvector
    raise RuntimeError(
        f"the leading factor did not settle in {_MAX_ITERATIONS} passes; try a larger basis"
    )


def _gram_product(
    series: DataFrame, windows: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute X'X times the basis by summing per-partition products."""
    basis_broadcast = series.sparkSession.sparkContext.broadcast((windows, basis))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_windows, local_basis = basis_broadcast.value
        product = np.zeros(local_basis.shape)
        for block in _iter_dense_blocks(batches, local_windows):
            product += block.T @ (block @ local_basis)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "part": product.ravel()}
        )

    partial_products = series.select("windows", "changes").mapInArrow(
        multiply_partition, "cell bigint, part double"
    )
    cells = (
        partial_products.groupBy("cell")
        .agg(F.sum("part").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    basis_broadcast.destroy()
    return cells["value"].to_numpy().reshape(basis.shape)


def _iter_dense_blocks(
    batches: Iterator[pa.RecordBatch], windows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a partition's rows of X as dense blocks of at most ``MAX_BASIS_CELLS`` elements."""
    rows_per_block = MAX_BASIS_CELLS // len(windows)
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            rows = batch.slice(start, rows_per_block)
            block = np.zeros((rows.num_rows, len(windows)))
            row_indices = np.arange(rows.num_rows).repeat(
                rows["windows"].value_lengths()
            )
            block[row_indices, windows.searchsorted(rows["windows"].flatten())] = rows[
                "changes"
            ].flatten()
            yield block
