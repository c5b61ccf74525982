"""Synchronous data-parallel gradient descent: per-partition gradient sums are combined into one global update."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from slicewise.operators.blocks import Block, Sums, sum_blocks


class MomentumDescent:
    """Gradient descent with momentum. Gradients are averaged over rows, so partition skew does not affect results."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float = 0.05, momentum: float = 0.9
    ) -> None:
        self.weights = weights
        self._velocity = np.zeros_like(weights)
        self._learning_rate = learning_rate
        self._momentum = momentum

    def step(
        self,
        df: DataFrame,
        loss_and_grad: Callable[[Block, np.ndarray], tuple[np.ndarray, ...]],
    ) -> float | None:
        """Take one step and return the mean loss before the update, or None if there is no training data.

        ``loss_and_grad`` returns a block's per-row losses and the gradient of their sum.
        """
        weights = self.weights

        def summarize(block: Block) -> Sums:
            losses, gradient = loss_and_grad(block, weights)
            return {"loss": np.array([losses.sum(), len(losses)]), "gradient": gradient}

        sums = sum_blocks(df, ["loss", "gradient"], summarize)
        if not sums:
            return None
        if not all(np.isfinite(values).all() for values in sums.values()):
            raise FloatingPointError(
                "The loss or a gradient is not finite; lower the learning rate."
            )
        loss, n_rows = sums["loss"].tolist()
        self._velocity = self._momentum * self._velocity + sums["gradient"] / n_rows
        self.weights = weights - self._learning_rate * self._velocity
        return loss / n_rows
