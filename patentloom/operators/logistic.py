"""Multinomial logistic regression on sparse rows, in a few dozen passes over the data.

MLlib scales every feature by its standard deviation even when the penalty applies to the unscaled
coefficients. A rare term in a long text then makes the problem so ill-conditioned that it does not
converge in a thousand passes. Preconditioning by the curvature, including the penalty, converges
quickly to the same optimum.
"""

import math
from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from patentloom.operators import softmax
from patentloom.operators.batches import limit_arrow_batch_size
from patentloom.operators.scratch import materialize
from patentloom.operators.sizes import input_bytes, shuffle_partitions

# Every task returns a full gradient, so it needs enough data to justify that overhead.
MIN_BYTES_PER_TASK = 2 << 20
# Above this many tasks, gradients are summed on the executors before being collected.
MAX_COLLECTED_GRADIENTS = 1
# Maximum number of gradients that one task sums in the tree aggregation.
GRADIENTS_PER_SUM = 128

_BINARY_SCHEMA = "bytes binary"
_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_BACKTRACKING_STEPS = 30

# Pickle the helper module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(softmax)


def fit_logistic(
    rows: DataFrame,
    num_classes: int,
    num_features: int,
    penalty: float,
    max_iterations: int,
    tolerance: float = 1e-5,
    prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> np.ndarray:
    """Minimise the weighted cross-entropy plus `penalty` / 2 times the squared coefficients.

    Returns coefficients in the layout used by `softmax`. The intercepts are not penalised.

    Args:
        rows: training data with `label`, `weight`, and the sparse arrays `indices` and `values`.
        tolerance: training stops when the objective's relative improvement falls below this value.
        prepare: derives the training columns from a batch with a different schema. Unlike a UDF,
            it does not need a second Python worker per task.
    """
    limit_arrow_batch_size(rows.sparkSession)
    serialized = rows.mapInArrow(
        lambda batches: softmax.serialize_batches(map(prepare, batches)), _BINARY_SCHEMA
    )
    serialized = materialize(serialized, "batches")
    # Using more tasks than cores would only add gradients to transfer in every pass.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_cores,
        shuffle_partitions(rows),
        input_bytes(serialized) // MIN_BYTES_PER_TASK + 1,
    )
    penalties = np.tile(np.append(np.full(num_features, penalty), 0.0), num_classes)
    # Caching avoids decoding in every pass; lost partitions are re-read from the scratch table.
    batches = serialized.coalesce(num_tasks).persist()

    def sum_over_batches(batch_fn: Callable, parameters: object) -> np.ndarray:
        broadcast = rows.sparkSession.sparkContext.broadcast(parameters)
        partial_sums = batches.mapInArrow(
            partial(softmax.sum_over_packed, batch_fn, broadcast), _BINARY_SCHEMA
        )
        total = sum(
            np.frombuffer(row.bytes)
            for row in _tree_sum(partial_sums, num_tasks).collect()
        )
        broadcast.destroy()
        return total

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        total = sum_over_batches(
            softmax.loss_and_gradient, point.reshape(num_classes, -1)
        )
        return total[0] + _dot(penalties, point**2) / 2, total[1:] + penalties * point

    try:
        sum_squares = sum_over_batches(softmax.weighted_squares, num_features)
        curvature = np.tile(sum_squares, num_classes) / num_classes + penalties
        optimum = _minimize(objective, curvature, max_iterations, tolerance)
    finally:
        batches.unpersist()
    return optimum.reshape(num_classes, num_features + 1)


def _tree_sum(partial_sums: DataFrame, num_tasks: int) -> DataFrame:
    """Tree-aggregate the per-task sums in a fixed order, so that rounding is reproducible."""
    while num_tasks > MAX_COLLECTED_GRADIENTS:
        num_tasks = math.ceil(num_tasks / GRADIENTS_PER_SUM)
        partial_sums = (
            partial_sums.withColumn("task", spark_partition_id())
            .repartitionById(num_tasks, "task")
            .sortWithinPartitions("task")
            .mapInArrow(softmax.sum_of_sums, _BINARY_SCHEMA)
        )
    return partial_sums


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    curvature: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS (Nocedal, 1980) from zero, with `curvature` as the initial Hessian diagonal."""
    point = np.zeros_like(curvature)
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = _descent_step(gradient, history, curvature)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * _dot(gradient, step):
                break
            step = step / 2
        point = point + step
        if loss - new_loss <= tolerance * loss:
            break
        history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    return point


def _descent_step(
    gradient: np.ndarray, history: deque, curvature: np.ndarray
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / curvature
    if history:
        step, grad_diff = history[-1]
        direction = (
            direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff / curvature)
        )
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float((left * right).sum())
