"""Training utilities shared by the small models: bounded sampling and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame


def bounded_sample(
    df: DataFrame, total_rows: int, limit: int, sample_key: Column
) -> DataFrame:
    """Sample ``limit`` of the ``total_rows`` rows, taking those with the lowest uniform ``sample_key``.

    Rows are filtered first so that, across all tasks, only slightly more than ``limit`` reach the final sort.
    """
    return (
        df.filter(sample_key < (1.2 * limit + 100) / max(total_rows, 1))
        .orderBy(sample_key)
        .limit(limit)
    )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
