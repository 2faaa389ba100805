"""Train the PII span classifier and apply it to a corpus."""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.arrays import iter_slices
from logtally.llm.frames import annotate, sanitize_text
from logtally.llm.pii.candidates import (
    KINDS,
    Span,
    extract_features,
    find_candidate_spans,
    find_strict_spans,
)
from logtally.llm.pii.trees import BoostedTrees, fit_platt_scaling, fit_trees, sigmoid

_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, strict: boolean, "
    "probability: double>>, redacted_text string"
)
_CANDIDATES_SCHEMA = "draw bigint, kind string, label boolean, features array<double>"
_SCORING_BATCH_SIZE = 8192


class Detector(NamedTuple):
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.trees.margins(features) + self.shift)


def train_detector(
    labelled_df: DataFrame, precision: float = 0.99, max_candidates: int = 100_000
) -> Detector:
    """Train a detector on candidates from 75% of the texts and calibrate it on the rest.

    Args:
        labelled_df: Rows with ``text`` and all of its PII as ``spans`` of ``kind``, ``start`` and
            ``end``. Null texts are ignored, and null spans mean the text has no PII.
        precision: Target precision. Each kind uses the lowest threshold, starting from 0.5, that
            achieves it on the held-out candidates.
        max_candidates: Maximum number of candidates to use, sampled by the hash of their text.

    Raises:
        ValueError: There are too few candidates for training and calibration.
    """
    texts_df = labelled_df.filter("text IS NOT NULL").select(
        F.xxhash64("text").alias("draw"), sanitize_text(), "spans"
    )
    candidates_df = texts_df.mapInArrow(_label_candidates, _CANDIDATES_SCHEMA)
    sample = (
        candidates_df.orderBy(*candidates_df.columns).limit(max_candidates).toArrow()
    )
    held_out = sample["draw"].to_numpy() % 4 == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "Too few labelled candidates to train and calibrate a detector"
        )
    features = np.stack(sample["features"].to_numpy())
    labels = sample["label"].to_numpy()
    kinds = sample["kind"].to_numpy()

    trees = fit_trees(features[~held_out], labels[~held_out])
    detector = Detector(
        trees,
        *fit_platt_scaling(trees.margins(features[held_out]), labels[held_out]),
        {},
    )
    for kind in KINDS:
        kind_mask = held_out & (kinds == kind)
        probabilities = detector.probabilities(features[kind_mask])
        detector.thresholds[kind] = _select_threshold(
            probabilities, labels[kind_mask], precision
        )
    return detector


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Detect and redact PII in the full text of each document, in one pass without a shuffle.

    Strict matches for emails, IPv4 addresses, card numbers and international phone numbers are
    always included, even if they overlap. The detector greedily adds other formats and kinds in
    descending probability order, longest first on ties, skipping any that overlap a selected span.
    An email with non-ASCII letters is added in full, even if a strict match covers part of it. Null
    or empty texts have no spans and are unchanged. Duplicate rows get identical results.

    Returns:
        ``docs`` with ``redacted_text``, in which a tag such as ``<EMAIL>`` replaces each value, and
        ``spans``, sorted by start and then kind. Each span has a ``kind``, ``start`` and exclusive
        ``end`` in code points, a ``strict`` flag, and a ``probability`` (1 for strict matches).
    """
    return annotate(docs, _SCHEMA, lambda: partial(_detect_and_redact, detector))


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            candidates = []
            for row in batch[row_slice].to_pylist():
                ground_truth = {
                    (span["kind"], span["start"], span["end"])
                    for span in row["spans"] or ()
                }
                for span in find_candidate_spans(row["text"]):
                    features = [
                        float(value) for value in extract_features(row["text"], span)
                    ]
                    candidates.append(
                        (row["draw"], span.kind, span in ground_truth, features)
                    )
            if candidates:
                column_names = ["draw", "kind", "label", "features"]
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*candidates)], column_names
                )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0


def _detect_and_redact(detector: Detector, texts: pa.Array) -> dict[str, list]:
    strings = texts.to_pylist()
    detections_by_row = [[] for _ in strings]
    candidates = (
        (row, span)
        for row, text in enumerate(strings)
        for span in find_candidate_spans(text or "")
    )
    while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
        features = np.array(
            [extract_features(strings[row], span) for row, span in batch], dtype=float
        )
        for (row, span), probability in zip(
            batch, detector.probabilities(features).tolist()
        ):
            if probability >= detector.thresholds[span.kind]:
                detections_by_row[row].append((span, probability))
    spans = [
        _select_spans(text or "", detections)
        for text, detections in zip(strings, detections_by_row)
    ]
    return {"spans": spans, "redacted_text": list(map(_redact, strings, spans))}


def _select_spans(text: str, detections: list[tuple[Span, float]]) -> list[tuple]:
    detections.sort(key=lambda entry: (-entry[1], entry[0].start - entry[0].end))
    strict_matches = [(span, True, 1.0) for span in find_strict_spans(text)]
    selected = []
    covered = np.zeros(len(text), dtype=bool)
    for span, is_strict, probability in strict_matches + [
        (span, False, probability) for span, probability in detections
    ]:
        if (
            is_strict
            or _is_unicode_email(text, span)
            or not covered[span.start : span.end].any()
        ):
            covered[span.start : span.end] = True
            selected.append((*span, is_strict, probability))
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))


def _is_unicode_email(text: str, span: Span) -> bool:
    value = text[span.start : span.end]
    return span.kind == "email" and "@" in value and not value.isascii()


def _redact(text: str | None, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text
