"""Detect licence notices at any position in a document.

A notice is a small part of its document, so each document is split into overlapping windows not much longer than the
templates. MinHash LSH retrieves candidate templates for each window, and shingle containment verifies them. The
template index is small and is shipped to the tasks, so the documents are scanned without a shuffle.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.hashing import splitmix64
from queuecast.llm.license_templates import Template
from queuecast.llm.rows import select_id_and_text
from queuecast.llm.tasks import map_text, python_values

WORD = re.compile(r"[^\W_]+")
# MinHash signature length budget. LSH bands use as many rows as fit within it.
SIGNATURE_HASHES = 1024
MATCH_TYPE = pa.struct(
    {
        "license_id": pa.string(),
        "category": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class LicenseSettings:
    """Settings for licence template matching.

    A template matches when a span of text contains at least ``min_containment`` of its distinct shingles. The span may
    be up to ``stretch`` times as long as the template. LSH bands are sized so that the false negative rate of even the
    weakest such match is at most ``miss_probability``. Shingles default to three words, the length of the shortest
    notices. Every worker holds the whole index, at about 22 bytes per character, so templates totalling more than
    ``max_template_characters`` are rejected; raise the limit if executors have enough memory.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    stretch: float = 1.25
    miss_probability: float = 1e-5
    max_template_characters: int = 8_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template],
    settings: LicenseSettings = LicenseSettings(),
) -> DataFrame:
    """Return one row per notice: ``doc_id``, ``license_id``, ``category``, ``containment``, ``start`` and ``end``.

    Offsets are in code points, and ``end`` is exclusive. Case, punctuation and line breaks are ignored. When matches
    overlap, the one with the highest count of found minus missing shingles is reported, so a full licence text takes
    precedence over the licences it mentions. Ties are broken by higher containment, then earlier position, then
    template sort order. A fallback template is reported only if the text has no other notice. Null texts and texts
    without a notice produce no rows.
    """
    if (
        sum(len(template.text) for template in templates)
        > settings.max_template_characters
    ):
        raise ValueError(
            f"the templates exceed max_template_characters, {settings.max_template_characters}"
        )
    if too_short := [
        template.text
        for template in templates
        if len(_tokenise(template.text)) < settings.shingle_words
    ]:
        raise ValueError(
            f"templates need {settings.shingle_words} words at least: {too_short}"
        )
    return_type = "array<struct<license_id: string, category: string, containment: double, start: long, end: long>>"
    matches = map_text(
        docs.sparkSession,
        functools.partial(LicenseIndex, list(templates), settings),
        return_type,
    )
    return select_id_and_text(docs).select("doc_id", F.inline(matches))


def choose_lsh_params(similarity: float, miss_probability: float) -> tuple[int, int]:
    """Return ``(bands, rows)`` giving a recall of at least ``1 - miss_probability`` at this Jaccard similarity."""

    def required_bands(rows: int) -> int:
        return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows)))

    rows = 1
    while (rows + 1) * required_bands(rows + 1) <= SIGNATURE_HASHES:
        rows += 1
    return required_bands(rows), rows


def _tokenise(text: str) -> list[str]:
    # The dotted capital I is the only letter that lower-cases to two characters, which would split its word.
    return WORD.findall(text.replace("İ", "i").lower())


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class _IndexedTemplate(NamedTuple):
    """A template and its distinct shingles. A match requires ``needed`` of them within ``reach`` positions."""

    template: Template
    shingles: np.ndarray
    needed: int
    reach: int


class _Match(NamedTuple):
    """A span of text containing ``n_found`` of a template's distinct shingles, located at ``positions``."""

    target: _IndexedTemplate
    n_found: int
    positions: np.ndarray

    @property
    def containment(self) -> float:
        return self.n_found / len(self.target.shingles)

    def precedence(self) -> tuple:
        n_missing = len(self.target.shingles) - self.n_found
        return (
            n_missing - self.n_found,
            -self.containment,
            self.positions[0],
            self.target.template,
        )


class _BandTable:
    """LSH table for templates whose ``reach`` is at most ``stride``. Any match fits in one ``2 * stride`` window."""

    def __init__(
        self, targets: list[_IndexedTemplate], stride: int, miss_probability: float
    ):
        self._targets, self._stride = targets, stride
        self._fewest_needed = min(target.needed for target in targets)
        self._own_shingles = np.unique(
            np.concatenate([target.shingles for target in targets])
        )
        min_similarity = min(
            target.needed / (2 * stride + len(target.shingles) - target.needed)
            for target in targets
        )
        self._salts = np.random.default_rng(stride).integers(
            1 << 64,
            size=choose_lsh_params(min_similarity, miss_probability),
            dtype=np.uint64,
        )
        self._buckets: dict[int, list[int]] = defaultdict(list)
        for index, target in enumerate(targets):
            for key in self._band_keys(target.shingles):
                self._buckets[key].append(index)

    def retrieve(
        self, shingles: np.ndarray, hits: np.ndarray
    ) -> list[_IndexedTemplate]:
        """Return the candidate templates that share an LSH band with at least one window.

        ``hits`` holds the positions of the shingles that occur in any template. Windows with too few of this table's
        shingles cannot pass verification, so their signatures are not computed.
        """
        if len(hits) < self._fewest_needed or not len(
            hits := hits[_isin_sorted(shingles[hits], self._own_shingles)]
        ):
            return []
        hit_counts = np.bincount(hits // self._stride)
        window_starts = (
            np.flatnonzero(
                hit_counts + np.append(hit_counts[1:], 0) >= self._fewest_needed
            )
            * self._stride
        )
        candidate_indices: set[int] = set()
        for start in window_starts:
            keys = self._buckets.keys() & self._band_keys(
                shingles[start : start + 2 * self._stride]
            )
            candidate_indices.update(*(self._buckets[key] for key in keys))
        return [self._targets[index] for index in candidate_indices]

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        distinct = np.unique(shingles)
        chunks = (
            distinct[start : start + 256, None, None]
            for start in range(0, len(distinct), 256)
        )
        signature = functools.reduce(
            np.minimum,
            (splitmix64(chunk ^ self._salts).min(axis=0) for chunk in chunks),
        )
        return signature.sum(axis=1).tolist()


class LicenseIndex:
    """LSH index of templates, grouped by length. Call it with an array of texts to get the notices in each."""

    def __init__(self, templates: Sequence[Template], settings: LicenseSettings):
        self._shingle_words = settings.shingle_words
        vocabulary = sorted(
            {word for template in templates for word in _tokenise(template.text)}
        )
        self._word_numbers = {
            word: word_id for word_id, word in enumerate(vocabulary, 1)
        }
        by_stride: dict[int, list[_IndexedTemplate]] = defaultdict(list)
        for template in templates:
            shingles = self._shingles(template.text)
            distinct = np.unique(shingles)
            max_span = math.ceil(settings.stretch * len(shingles))
            n_required = math.ceil(round(settings.min_containment * len(distinct), 9))
            by_stride[1 << (max_span - 1).bit_length()].append(
                _IndexedTemplate(template, distinct, n_required, max_span)
            )
        self._tables = [
            _BandTable(targets, stride, settings.miss_probability)
            for stride, targets in by_stride.items()
        ]
        all_shingles = (
            target.shingles for targets in by_stride.values() for target in targets
        )
        self._known = np.unique(np.concatenate([np.zeros(0, np.uint64), *all_shingles]))

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.notices(text) for text in python_values(texts)], pa.list_(MATCH_TYPE)
        )

    def notices(self, text: str) -> list[tuple[str, str, float, int, int]]:
        """Return the licence id, category, containment, start and end of each notice, ordered by position."""
        shingles = self._shingles(text)
        if not self._tables or not len(
            hits := np.flatnonzero(_isin_sorted(shingles, self._known))
        ):
            return []
        candidates = (
            target
            for table in self._tables
            for target in table.retrieve(shingles, hits)
        )
        selected = _select_non_overlapping(
            [
                match
                for target in candidates
                for match in _verify_template(target, shingles, hits)
            ],
            shingles,
        )
        selected = [
            (match, extent)
            for match, extent in selected
            if not match.target.template.is_fallback
        ] or selected
        word_spans = [word.span() for word in WORD.finditer(text)] if selected else []
        notices = []
        for match, extent in selected:
            template = match.target.template
            (start, _), (_, end) = (
                word_spans[extent[0]],
                word_spans[extent[-1] + self._shingle_words - 1],
            )
            notices.append(
                (template.license_id, template.category, match.containment, start, end)
            )
        return notices

    def _shingles(self, text: str) -> np.ndarray:
        """Encode each shingle as an integer with one digit per word id. Out-of-vocabulary words have id 0."""
        word_ids = np.fromiter(
            map(self._word_numbers.get, _tokenise(text), itertools.repeat(0)), np.uint64
        )
        base = np.uint64((len(self._word_numbers) + 1) | 1)
        shingles = np.zeros(max(0, len(word_ids) - self._shingle_words + 1), np.uint64)
        for offset in range(self._shingle_words):
            shingles = shingles * base + word_ids[offset : offset + len(shingles)]
        return shingles


def _verify_template(
    target: _IndexedTemplate, shingles: np.ndarray, hits: np.ndarray
) -> Iterator[_Match]:
    """Yield a match for each span that contains enough of the template's distinct shingles.

    A span starts at every occurrence of a template shingle. An occurrence counts towards the spans that include it and
    start after the previous occurrence of the same shingle. Those spans are consecutive, so a single cumulative sum
    gives all counts regardless of template length.
    """
    positions = hits[_isin_sorted(shingles[hits], target.shingles)]
    sort_order = np.argsort(shingles[positions], kind="stable")
    duplicates = np.flatnonzero(np.diff(shingles[positions[sort_order]]) == 0)
    first_span_indices = np.searchsorted(
        positions, positions - target.reach, side="right"
    )
    np.maximum.at(
        first_span_indices, sort_order[duplicates + 1], sort_order[duplicates] + 1
    )
    n_found = np.bincount(
        first_span_indices, minlength=len(positions)
    ).cumsum() - np.arange(len(positions))
    stops = np.searchsorted(positions, positions + target.reach)
    for start in np.flatnonzero(n_found >= target.needed):
        yield _Match(target, int(n_found[start]), positions[start : stops[start]])


def _select_non_overlapping(
    matches: list[_Match], shingles: np.ndarray
) -> list[tuple[_Match, range]]:
    """Greedily select the best non-overlapping matches, each with its :func:`_match_extent`, ordered by position."""
    covered: set[int] = set()
    selected = []
    for match in (
        match
        for match in sorted(matches, key=_Match.precedence)
        if match.positions[0] not in covered
    ):
        if covered.isdisjoint(extent := _match_extent(match.positions, shingles)):
            covered.update(extent)
            selected.append((match, extent))
    return sorted(selected, key=lambda pair: pair[1].start)


def _match_extent(positions: np.ndarray, shingles: np.ndarray) -> range:
    """Return the range from a match's first shingle to the end of the contiguous run with its last new shingle."""
    last_new_index = np.unique(shingles[positions], return_index=True)[1].max()
    is_run_end = np.diff(positions[last_new_index:], append=0) != 1
    return range(positions[0], positions[last_new_index + is_run_end.argmax()] + 1)
