"""Alternating least squares.

``training`` is the entry point. It picks one of two data layouts, which produce the same model:
``blocked`` when the item catalogue is small enough to broadcast, ``joined`` otherwise.
"""

from tastegrid.operators.als.matrix import Fit, RatingMatrix, Trial
from tastegrid.operators.als.training import (
    detach,
    fit_als,
    fit_and_evaluate,
    open_matrix,
)

__all__ = [
    "Fit",
    "RatingMatrix",
    "Trial",
    "detach",
    "fit_als",
    "fit_and_evaluate",
    "open_matrix",
]
