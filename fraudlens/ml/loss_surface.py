"""Evaluate the log loss at many weight vectors in a single pass over the training data."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.numeric import LOG_EPSILON

# Block size (rows times weight vectors) per matrix product, small enough to fit in the CPU cache.
_BLOCK_CELLS = 2**15
# Logarithms are expensive, so take one per product of this many likelihoods. The epsilon added to
# each likelihood keeps a product of this size from underflowing.
_FACTORS_PER_LOG = 16


@dataclass(frozen=True)
class LossSurface:
    """Loss and gradient per weight vector, and Hessians for a subset, averaged over all rows."""

    losses: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray


def compute_loss_surface(
    design_df: DataFrame, weight_vectors: np.ndarray, hessian_indices: np.ndarray
) -> LossSurface:
    """Compute the loss surface over `design_df` (model inputs, then the label, all doubles).

    `weight_vectors` has one vector per row, and `hessian_indices` selects the rows that also get a
    Hessian. Each task reduces its partition to a fixed-size array of partial sums, which Spark
    aggregates. The work is a dense matrix product, which column expressions cannot express, so
    tasks use NumPy on Arrow batches.
    """
    num_vectors, num_features = weight_vectors.shape
    triu_rows, triu_cols = np.triu_indices(num_features)
    segment_sizes = [
        1,
        num_vectors,
        num_vectors * num_features,
        len(hessian_indices) * len(triu_rows),
    ]
    block_rows = max(_BLOCK_CELLS // max(num_vectors, len(triu_rows)), 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(sum(segment_sizes))
        row_count, losses, gradients, hessians = np.split(
            sums, np.cumsum(segment_sizes[:-1])
        )
        for batch in batches:
            matrix = np.column_stack([column.to_numpy() for column in batch.columns])
            row_count += len(matrix)
            for start in range(0, len(matrix), block_rows):
                features, labels = np.hsplit(
                    matrix[start : start + block_rows], [num_features]
                )
                with np.errstate(over="ignore"):
                    probas = 1 / (1 + np.exp(-features @ weight_vectors.T))
                likelihoods = np.abs(1 - labels - probas) + LOG_EPSILON
                chunk_starts = range(0, len(features), _FACTORS_PER_LOG)
                losses -= np.log(np.multiply.reduceat(likelihoods, chunk_starts)).sum(
                    axis=0
                )
                gradients += ((probas - labels).T @ features).ravel()
                sigmoid_derivatives = probas[:, hessian_indices] * (
                    1 - probas[:, hessian_indices]
                )
                hessians += (
                    sigmoid_derivatives.T
                    @ (features[:, triu_rows] * features[:, triu_cols])
                ).ravel()
        yield pa.record_batch({"slot": np.arange(len(sums)), "value": sums})

    partial_sums_df = design_df.mapInArrow(sum_partition, "slot bigint, value double")
    totals = (
        partial_sums_df.groupBy("slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("slot")
    )
    sums = totals["value"].to_numpy()
    if not sums[:1].any():
        raise ValueError("There are no rows to train on")
    _, losses, gradients, upper_triangles = np.split(
        sums / sums[0], np.cumsum(segment_sizes[:-1])
    )
    hessians = np.empty((len(hessian_indices), num_features, num_features))
    hessians[:, triu_rows, triu_cols] = hessians[:, triu_cols, triu_rows] = (
        upper_triangles.reshape(len(hessian_indices), -1)
    )
    return LossSurface(losses, gradients.reshape(num_vectors, num_features), hessians)
