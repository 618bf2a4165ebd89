"""The logistic function, shared by the small models in this package."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large positive or negative inputs."""
    return np.exp(-np.logaddexp(0, -log_odds))
