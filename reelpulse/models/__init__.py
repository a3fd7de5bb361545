"""Models trained on the ratings using Spark aggregations."""

from __future__ import annotations

from typing import NamedTuple


class HeldOutError(NamedTuple):
    """The errors of a model and a naive baseline on held-out data.

    Both are None if the test set is empty.
    """

    measure: str
    model: float | None
    baseline: float | None
