"""Reusable DataFrame operators."""

from feedlane.operators.dedupe import first_by, keep_first_per_key
from feedlane.operators.median import weighted_median
from feedlane.operators.topk import top_per_group
from feedlane.operators.weighted import event_weights, weighted_join

__all__ = [
    "event_weights",
    "first_by",
    "keep_first_per_key",
    "top_per_group",
    "weighted_join",
    "weighted_median",
]
