"""Detect and redact credentials using regex rules and a classifier that scores every key-like string."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from queuecast.llm.rows import select_id_and_text
from queuecast.llm.secret_model import SecretModel
from queuecast.llm.secret_network import Snippet
from queuecast.llm.tasks import map_text, python_values

RULE_KINDS = ["assign", "access", "hex"]
LEARNED_KIND = "learned"
ASSIGNMENT_PREFIX = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
ASSIGNMENT = re.compile(
    ASSIGNMENT_PREFIX + "([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
MIN_ASSIGNED_CHARACTERS = 12
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
HEX_STRING = re.compile("[0-9a-f]{16,}")
# Classifier candidates are runs of 12 or more key characters and assigned values of 12 or more printable characters.
# An assigned value ends at a space or a quote and excludes trailing sentence punctuation.
KEY_LIKE = re.compile("[A-Za-z0-9+/_-]{12,}={0,2}")
ANY_ASSIGNMENT = re.compile(
    ASSIGNMENT_PREFIX + "([!#-&(-~]{12,})(?<![.,;])", re.IGNORECASE | re.ASCII
)
CONTEXT_BEFORE, CONTEXT_AFTER = 24, 12
REDACTION = "[SECRET]"

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)

Bounds = tuple[int, int]


class Span(NamedTuple):
    """A secret at code point offsets ``[start, end)``. Only learned spans have a ``probability``."""

    kind: str
    start: int
    end: int
    probability: float | None = None


def scan_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of :class:`Span` sorted by start and then kind.

    The array is empty for a null text. The leftmost non-overlapping matches of each rule are always reported, and
    assignment spans include the keyword. Matches of different kinds may overlap. If ``model`` is given, candidates
    that reach its threshold and are not fully covered by rule matches are added with kind ``learned``.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(python_values(texts), model), pa.list_(SPAN_TYPE))

    return_type = (
        "array<struct<kind: string, start: long, end: long, probability: double>>"
    )
    return select_id_and_text(docs).select(
        "doc_id", map_text(docs.sparkSession, lambda: scan, return_type).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel | None, replacement: str = REDACTION
) -> DataFrame:
    """Return ``docs`` with each group of overlapping spans in ``text`` replaced by ``replacement``.

    For redacted rows, ``n_chars`` is recomputed if the column exists and has an integral type; otherwise it is left
    as is. Both column names are matched case-insensitively. Rows without secrets are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        values = python_values(texts)
        text_spans = zip(values, find_spans(values, model))
        return pa.array(
            [
                _replace(text, spans, replacement) if spans else None
                for text, spans in text_spans
            ],
            pa.string(),
        )

    redacted = map_text(docs.sparkSession, lambda: redact, "string")
    updated_columns = {}
    for field in docs.schema:
        if field.name.lower() == "text":
            updated_columns[field.name] = F.coalesce(
                redacted.cast(field.dataType), field.name
            )
        elif field.name.lower() == "n_chars" and isinstance(
            field.dataType, IntegralType
        ):
            updated_columns[field.name] = F.coalesce(
                F.length(redacted).try_cast(field.dataType), field.name
            )
    return docs.withColumns(updated_columns)


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return one training example per key-like run, labelled ``is_secret`` if rule matches fully cover it.

    These weak labels substitute for human-reviewed findings. A hex match counts only if it mixes digits and letters,
    since that rule also matches any long number.
    """

    def iter_findings(text: str) -> Iterator[tuple]:
        runs = _find_key_like_runs(text)
        spans = (
            span
            for span in _find_rule_spans(text, runs)
            if not _is_number_or_word(text[span.start : span.end])
        )
        rule_mask = _coverage_mask(text, list(spans))
        for start, end in runs:
            yield *_extract_snippet(text, start, end), all(rule_mask[start:end])

    def label(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_findings(text)) for text in python_values(texts)],
            pa.list_(FINDING_TYPE),
        )

    return_type = "array<struct<before: string, value: string, after: string, is_secret: boolean>>"
    return select_id_and_text(docs).select(
        F.inline(map_text(docs.sparkSession, lambda: label, return_type))
    )


def find_spans(texts: Sequence[str], model: SecretModel | None) -> list[list[Span]]:
    """Return each text's spans sorted by start. Candidates from all texts are scored in one batch."""
    runs = [_find_key_like_runs(text) for text in texts]
    spans_per_text = [
        _find_rule_spans(text, text_runs) for text, text_runs in zip(texts, runs)
    ]
    if model:
        candidates = [
            sorted({*text_runs, *_find_assigned_values(text)})
            for text, text_runs in zip(texts, runs)
        ]
        snippets = [
            _extract_snippet(text, *bounds)
            for text, text_bounds in zip(texts, candidates)
            for bounds in text_bounds
        ]
        probabilities = iter(model.probabilities(snippets).tolist())
        for text, text_bounds, spans in zip(texts, candidates, spans_per_text):
            rule_mask = _coverage_mask(text, spans)
            for (start, end), probability in zip(text_bounds, probabilities):
                if probability >= model.threshold and not all(rule_mask[start:end]):
                    spans.append(Span(LEARNED_KIND, start, end, probability))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_per_text]


def _find_key_like_runs(text: str) -> list[Bounds]:
    return [run.span() for run in KEY_LIKE.finditer(text)]


def _find_assigned_values(text: str) -> list[Bounds]:
    return (
        [match.span(2) for match in ANY_ASSIGNMENT.finditer(text)]
        if "=" in text or ":" in text
        else []
    )


def _find_rule_spans(text: str, runs: list[Bounds]) -> list[Span]:
    """Return matches in rule order. Access keys and hex strings can only occur within key-like runs."""
    assignments = ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    matches = [
        [match for match in assignments if len(match[2]) >= MIN_ASSIGNED_CHARACTERS]
    ]
    for rule in (ACCESS_KEY, HEX_STRING):
        matches.append(
            [match for bounds in runs for match in rule.finditer(text, *bounds)]
        )
    return [
        Span(kind, *match.span())
        for kind, rule_matches in zip(RULE_KINDS, matches)
        for match in rule_matches
    ]


def _extract_snippet(text: str, start: int, end: int) -> Snippet:
    return Snippet(
        text[max(0, start - CONTEXT_BEFORE) : start],
        text[start:end],
        text[end : end + CONTEXT_AFTER],
    )


def _is_number_or_word(match: str) -> bool:
    return match.isdigit() or (match.isalpha() and match.islower())


def _coverage_mask(text: str, spans: list[Span]) -> bytearray:
    """Return a mask marking the characters covered by any span."""
    mask = bytearray(len(text))
    for span in spans:
        mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return mask


def _replace(text: str, spans: list[Span], replacement: str) -> str:
    unredacted_parts, position = [], 0
    for span in spans:
        if span.start >= position:
            unredacted_parts.append(text[position : span.start])
        position = max(position, span.end)
    return replacement.join([*unredacted_parts, text[position:]])
