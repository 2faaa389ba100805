"""Detect and redact personally identifiable information (PII).

High-recall patterns generate overlapping candidate spans, gradient-boosted trees score each on its
format and context, and calibrated thresholds determine which to redact. Values that match a strict
format are always redacted.
"""

from logtally.llm.pii.detector import Detector, find_personal_data, train_detector
from logtally.llm.pii.examples import plant_examples

__all__ = ["Detector", "find_personal_data", "plant_examples", "train_detector"]
