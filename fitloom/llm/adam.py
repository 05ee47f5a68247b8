"""The Adam optimiser (Kingma and Ba, 2015), for the small models that are fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def minimise(
    parameters: Parameters,
    compute_gradients: Callable[[], Parameters],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly towards zero."""
    first_moments = {name: np.zeros_like(values) for name, values in parameters.items()}
    second_moments = {
        name: np.zeros_like(values) for name, values in parameters.items()
    }
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (steps + 1 - step)
            / steps
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
