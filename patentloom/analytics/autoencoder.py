"""A small autoencoder for a monthly series (twelve points per year, regardless of store size).

A sliding window around each month is encoded through a bottleneck of two hidden units. That is
enough capacity to capture the local level and slope, but not a single-month spike or dip.
"""

import numpy as np
import pyarrow as pa

NEIGHBOURS = 6
HIDDEN_UNITS = 2
TRAINING_STEPS = 500
LEARNING_RATE = 0.05
MOMENTUM = 0.9


def with_reconstruction(series: pa.Table, seed: int) -> pa.Table:
    """Sort by `month` and append an `expected` column with the reconstruction of `count`."""
    series = series.sort_by("month")
    return series.append_column(
        "expected", [reconstruct(series["count"].to_numpy(), seed)]
    )


def reconstruct(counts: np.ndarray, seed: int) -> np.ndarray:
    """Train the autoencoder on chronologically ordered counts and return their reconstruction."""
    log_counts = np.log1p(counts)
    mean = log_counts.mean()
    std = log_counts.std() or 1.0
    padded = np.pad((log_counts - mean) / std, NEIGHBOURS, mode="reflect")
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * NEIGHBOURS + 1)

    # Mask the target month in the input so the network cannot learn to copy it.
    reconstructed = _fit_and_predict(
        np.delete(windows, NEIGHBOURS, axis=1), windows, seed
    )
    return np.expm1(reconstructed[:, NEIGHBOURS] * std + mean)


def _fit_and_predict(inputs: np.ndarray, targets: np.ndarray, seed: int) -> np.ndarray:
    """Fit by gradient descent with momentum and return the predictions for `inputs`.

    Uses the Huber loss for robustness to outliers.
    """
    rng = np.random.default_rng(seed)
    inputs = _with_bias(inputs)
    encoder = rng.normal(scale=0.1, size=(inputs.shape[1], HIDDEN_UNITS))
    decoder = rng.normal(scale=0.1, size=(HIDDEN_UNITS + 1, targets.shape[1]))
    encoder_step = np.zeros_like(encoder)
    decoder_step = np.zeros_like(decoder)
    for _ in range(TRAINING_STEPS):
        latent = np.tanh(inputs @ encoder)
        output_grad = np.clip(_with_bias(latent) @ decoder - targets, -0.5, 0.5) / len(
            inputs
        )
        latent_grad = output_grad @ decoder[:-1].T * (1 - latent**2) / len(encoder)
        decoder_step = (
            MOMENTUM * decoder_step - LEARNING_RATE * _with_bias(latent).T @ output_grad
        )
        encoder_step = MOMENTUM * encoder_step - LEARNING_RATE * inputs.T @ latent_grad
        encoder = encoder + encoder_step
        decoder = decoder + decoder_step
    return _with_bias(np.tanh(inputs @ encoder)) @ decoder


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])
