"""Numerical routines for a linear softmax model on Arrow batches of sparse rows.

Coefficients have one row per class and one column per feature, plus a final intercept column.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

# Parquet buffers 100 values before checking their size, so each must stay around 1 MB.
_ROWS_PER_SERIALIZED_BATCH = 1000


def log_probabilities(
    indices: pa.Array, values: pa.Array, coefficients: np.ndarray
) -> np.ndarray:
    """Return the log probabilities as an array of shape (classes, batch rows)."""
    row, feature, value = _sparse_entries(indices, values)
    logits = np.array(
        [
            np.bincount(row, value * coef[feature], len(indices)) + coef[-1]
            for coef in coefficients
        ]
    )
    return logits - np.logaddexp.reduce(logits, axis=0)


def loss_and_gradient(batch: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
    """Return a vector of the batch's weighted cross-entropy followed by its flattened gradient."""
    weight = batch["weight"].to_numpy()
    label_indices = (batch["label"].to_numpy(), np.arange(len(batch)))
    log_probs = log_probabilities(batch["indices"], batch["values"], coefficients)
    errors = np.exp(log_probs)
    errors[label_indices] -= 1

    row, feature, value = _sparse_entries(batch["indices"], batch["values"])
    gradient = [
        np.append(
            np.bincount(feature, value * error[row], coefficients.shape[1] - 1),
            error.sum(),
        )
        for error in errors * weight
    ]
    return np.concatenate([[-(weight * log_probs[label_indices]).sum()], *gradient])


def weighted_squares(batch: pa.RecordBatch, features: int) -> np.ndarray:
    """Return the weighted sum of squares of each feature, followed by that of the intercept."""
    weight = batch["weight"].to_numpy()
    row, feature, value = _sparse_entries(batch["indices"], batch["values"])
    return np.append(
        np.bincount(feature, weight[row] * value**2, features), weight.sum()
    )


def serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize batches to Arrow IPC `bytes` that Spark can store and read without conversion."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SERIALIZED_BATCH):
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, batch.schema) as writer:
                writer.write_batch(batch.slice(start, _ROWS_PER_SERIALIZED_BATCH))
            yield pa.record_batch({"bytes": [stream.getvalue().to_pybytes()]})


def sum_over_packed(
    measure: Callable, parameters: Broadcast, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum `measure(batch, parameters)` over serialized batches into a single `bytes` value."""
    batches = (
        batch for buffer in _iter_buffers(rows) for batch in pa.ipc.open_stream(buffer)
    )
    return _sum_vectors(measure(batch, parameters.value) for batch in batches)


def sum_of_sums(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine partial sums from `sum_over_packed` into a single sum."""
    return _sum_vectors(map(np.frombuffer, _iter_buffers(rows)))


def _iter_buffers(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.Buffer]:
    return (value.as_buffer() for batch in rows for value in batch["bytes"])


def _sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(vectors)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"bytes": [total.tobytes()]})


def _sparse_entries(indices: pa.Array, values: pa.Array) -> tuple[np.ndarray, ...]:
    arrays = (indices.value_parent_indices(), indices.flatten(), values.flatten())
    return tuple(array.to_numpy() for array in arrays)
