"""Licence notice detection using dictionary compression.

The text around each trigger keyword is a candidate block. It is compressed once without a
dictionary and once with each template as a raw Zstandard dictionary: a template that occurs in the
block reduces its compressed size. The templates with the highest savings are then diffed against
the block word by word, which verifies the match and shows exactly how the wording differs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridpanel.llm.common.frames import sanitise_text
from gridpanel.llm.common.tasks import Shared, make_text_udf
from gridpanel.llm.license_templates import (
    TRIGGER_KEYWORDS,
    DECISIVE_WORDS,
    LIMITING_WORDS,
    SHORT_NAMES,
    TEMPLATES,
    LicenseTemplate,
)

NOTICES_TYPE = """array<struct<
    license: string, category: string, verdict: string, start: long, end: long,
    saved_bytes: int, missing_words: array<string>, added_words: array<string>
>>"""
WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
VERSION_PATTERN = re.compile(r"\d(\.\d+)*")
COMPRESSION_LEVEL = 6
# To be diffed, a template must save at least this fraction of the bytes it saves on its own text.
MIN_COMPRESSION_SAVING = 0.2
# Extra words of context in a block, beyond the largest distance to a keyword in any template.
MARGIN_WORDS = 8
NARROW_WINDOW_RADII = (2, 6, 12)
# Text is tokenised only near keywords, allowing this many characters per word.
CHARACTERS_PER_WORD = 50


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keywords: Sequence[str] = TRIGGER_KEYWORDS,
    min_similarity: float = 0.75,
    top_k: int = 8,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and add ``notices`` (in text order) and sorted, distinct ``licenses``.

    A notice holds the licence and category, a zero-based character span, the bytes saved by its
    template, and the words missing or added relative to the template. Its verdict is ``exact``,
    ``variant``, or ``altered`` if a word such as "not" or "only" differs. Case, punctuation, line
    breaks and comment markers are ignored. The ``top_k`` templates for each block are diffed and
    need a word-level similarity of at least ``min_similarity``. Every template must contain one of
    ``keywords``. Only the first licence in an SPDX tag is read, without any suffix such as
    ``-or-later``.

    Null or empty texts have no notices, and ties are broken by template order. All rows are
    preserved, including duplicates and rows with nulls. Existing ``notices`` and ``licenses``
    columns are overwritten, and other columns are unchanged. Empty input produces empty output.
    """
    scanner = Shared(
        docs.sparkSession, LicenseScanner(templates, keywords, min_similarity, top_k)
    )
    arrow_type = to_arrow_type(DataType.fromDDL(NOTICES_TYPE))

    def scan_batch(texts: pa.Array) -> pa.Array:
        notices_by_row = [[] for _ in range(len(texts))]
        has_keyword = pc.match_substring_regex(
            texts, scanner.value.cue.pattern, ignore_case=True
        )
        for row in np.flatnonzero(has_keyword):
            notices_by_row[row] = scanner.value.notices(texts[row].as_py())
        return pa.array(notices_by_row, arrow_type)

    notices = make_text_udf(scan_batch, NOTICES_TYPE)(sanitise_text(text_column))
    licenses = array_sort(array_distinct(col("notices")["license"]))
    return docs.withColumn("notices", notices).withColumn("licenses", licenses)


class Notice(NamedTuple):
    license: str
    category: str
    verdict: str
    start: int
    end: int
    saved_bytes: int
    missing_words: list[str]
    added_words: list[str]


class _Match(NamedTuple):
    """A verified template match on the word range ``start:stop``; lower ``cost`` is better."""

    cost: int
    template: int
    start: int
    stop: int
    saved_bytes: int
    missing: list[str]
    added: list[str]


class LicenseScanner:
    """Finds licence notices in a text. Compression dictionaries are built once per worker."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keywords: Sequence[str],
        min_similarity: float,
        top_k: int,
    ) -> None:
        self.cue = re.compile("|".join(map(re.escape, keywords)), re.IGNORECASE)
        self._templates = templates
        self._min_agreement = min_similarity
        self._winners = top_k
        self._wordings, self._reach = [], 0
        for template in templates:
            words, _, keyword_indices = self._read(
                template.wording, 0, len(template.wording)
            )
            if not keyword_indices:
                raise ValueError(f"no cue occurs in a template of {template.license}")
            max_distance = max(
                min(abs(i - j) for j in keyword_indices) for i in range(len(words))
            )
            self._wordings.append(words)
            self._reach = max(self._reach, max_distance + MARGIN_WORDS)
        self._longest = max(map(len, self._wordings), default=0) * 3 // 2 + 1

    def notices(self, text: str) -> list[Notice]:
        """Return all notices in the text, ordered by position."""
        keyword_offsets = (hit.start() for hit in self.cue.finditer(text))
        regions = _merge_context_windows(
            keyword_offsets,
            *(CHARACTERS_PER_WORD * n for n in (self._reach, self._longest)),
        )
        return [
            notice for region in regions for notice in self._notices_in(text, *region)
        ]

    def _notices_in(
        self, text: str, region_start: int, region_end: int
    ) -> list[Notice]:
        """Return notices for the best non-overlapping matches across a region's blocks."""
        words, spans, keyword_indices = self._read(text, region_start, region_end)
        matches = [
            match
            for block in self._blocks(keyword_indices)
            for match in self._matches(words, *block)
        ]
        covered, notices = bytearray(len(words)), []
        for _, template_idx, start, stop, saved_bytes, missing, added in sorted(
            matches
        ):
            if not any(covered[start:stop]):
                covered[start:stop] = b"\1" * (stop - start)
                verdict = "variant" if missing or added else "exact"
                verdict = (
                    "altered"
                    if LIMITING_WORDS.intersection(missing + added)
                    else verdict
                )
                span = spans[start][0], spans[stop - 1][1]
                notices.append(
                    Notice(
                        *self._templates[template_idx][:2],
                        verdict,
                        *span,
                        saved_bytes,
                        missing,
                        added,
                    )
                )
        return sorted(notices, key=lambda notice: notice.start)

    def _read(
        self, text: str, region_start: int, region_end: int
    ) -> tuple[list[str], list[tuple], list[int]]:
        """Return a region's normalised words, their spans, and the word indices of keyword hits."""
        spans = [
            match.span()
            for match in WORD_PATTERN.finditer(text, region_start, region_end)
        ]
        words = [text[start:stop].lower().removesuffix(".0") for start, stop in spans]
        hits = self.cue.finditer(text, region_start, region_end)
        keyword_indices = [bisect_left(spans, (hit.start() + 1,)) - 1 for hit in hits]
        for i in keyword_indices:
            words[i] = words[i].replace("licenc", "licens")
        return words, spans, keyword_indices

    def _blocks(self, keyword_indices: list[int]) -> Iterator[tuple[int, int]]:
        """Yield word ranges around keywords, splitting long ones with one notice length of overlap.

        The few bytes that a short template saves can be lost in the noise of a large block, so
        each keyword also gets its own narrow blocks.
        """
        for radius in NARROW_WINDOW_RADII:
            yield from ((max(0, i - radius), i + radius + 1) for i in keyword_indices)
        for window_start, window_end in _merge_context_windows(
            keyword_indices, self._reach, self._longest
        ):
            for start in range(
                window_start,
                max(window_start + 1, window_end - self._longest),
                self._longest,
            ):
                yield start, min(window_end, start + 2 * self._longest)

    def _matches(self, words: list[str], start: int, stop: int) -> Iterator[_Match]:
        """Yield the best match in a block, then repeat the search on either side of it."""
        pending = [(start, stop)]
        while pending:
            start, stop = pending.pop()
            block = " ".join(words[start:stop])
            candidates = self._ranking(block.encode()) if self.cue.search(block) else []
            matches = (
                self._confirm(words, start, stop, *candidate)
                for candidate in candidates
            )
            if best := min(filter(None, matches), default=None):
                yield best
                pending += [(start, best.start), (best.stop, stop)]

    def _ranking(self, block: bytes) -> list[tuple[int, int]]:
        """Return (index, bytes saved) for the top templates, ranked by relative saving."""
        baseline_size, *sizes_with_dict = (
            len(compressor.compress(block)) for compressor in self._compressors
        )
        saved_bytes = baseline_size - np.array(sizes_with_dict, np.int64)
        saving_ratios = saved_bytes / self._utmost_savings
        top_indices = np.argsort(-saving_ratios, kind="stable")[: self._winners]
        return [
            (int(i), int(saved_bytes[i]))
            for i in top_indices
            if saving_ratios[i] >= MIN_COMPRESSION_SAVING
        ]

    def _confirm(
        self,
        words: list[str],
        start: int,
        stop: int,
        template_idx: int,
        saved_bytes: int,
    ) -> _Match | None:
        """Diff a template against the most similar part of a block; return None if rejected."""
        template_words = self._wordings[template_idx]
        runs = _find_matching_blocks(template_words, words, start, stop)
        if not runs:
            return None
        start, stop = runs[0][1], runs[-1][1] + runs[-1][2]
        if start and words[start - 1] in ("not", "never"):
            start -= 1
        matched_in_template = {
            i + offset for i, _, size in runs for offset in range(size)
        }
        matched_in_text = {i + offset for _, i, size in runs for offset in range(size)}
        missing = [
            word
            for i, word in enumerate(template_words)
            if i not in matched_in_template
        ]
        added = [words[i] for i in range(start, stop) if i not in matched_in_text]
        similarity = len(matched_in_template) / max(len(template_words), stop - start)
        version_indices = (
            i for i in range(len(template_words)) if _is_version(template_words, i)
        )
        is_other_license = DECISIVE_WORDS.intersection(
            missing + added
        ) or not matched_in_template.issuperset(version_indices)
        if (
            is_other_license
            or SHORT_NAMES.intersection(missing)
            or similarity < self._min_agreement
        ):
            return None
        cost = len(missing) + len(added) - len(matched_in_template)
        return _Match(cost, template_idx, start, stop, saved_bytes, missing, added)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A baseline compressor with no dictionary, followed by one compressor per template."""
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        encoded_templates = (
            f" {' '.join(words)} ".encode() + bytes(8) for words in self._wordings
        )
        dictionaries = [
            None,
            *(
                zstandard.ZstdCompressionDict(data, dict_type)
                for data in encoded_templates
            ),
        ]
        return [
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, data) for data in dictionaries
        ]

    @cached_property
    def _utmost_savings(self) -> np.ndarray:
        baseline, *dict_compressors = self._compressors
        encoded_templates = [" ".join(words).encode() for words in self._wordings]
        savings = [
            len(baseline.compress(data)) - len(compressor.compress(data))
            for data, compressor in zip(encoded_templates, dict_compressors)
        ]
        return np.maximum(savings, 1)


def _merge_context_windows(
    positions: Iterable[int], radius: int, max_gap: int
) -> list[list[int]]:
    """Return ranges within ``radius`` of sorted positions, merging positions up to ``max_gap`` apart."""
    windows: list[list[int]] = []
    for position in positions:
        if not windows or position + radius - windows[-1][1] > max(max_gap, 2 * radius):
            windows.append([max(0, position - radius), 0])
        windows[-1][1] = position + radius + 1
    return windows


def _find_matching_blocks(
    template_words: list[str], words: list[str], start: int, stop: int
) -> list[tuple[int, int, int]]:
    """Return (template index, text index, length) for matching word runs around the longest one."""
    anchor = SequenceMatcher(
        None, template_words, words[start:stop], False
    ).find_longest_match()
    if not anchor.size:
        return []
    margin = max(2, len(template_words) // 3)
    aligned_start = start + anchor.b - anchor.a
    start, stop = max(start, aligned_start - margin), min(
        stop, aligned_start + len(template_words) + margin
    )
    *blocks, _ = SequenceMatcher(
        None, template_words, words[start:stop], False
    ).get_matching_blocks()
    return [
        (template_pos, start + text_pos, size)
        for template_pos, text_pos, size in blocks
    ]


def _is_version(template_words: list[str], index: int) -> bool:
    """Return whether a word is a version number rather than a clause number in a long template."""
    in_version_context = len(template_words) < 20 or template_words[index - 1] in (
        "version",
        "v",
    )
    return (
        in_version_context
        and VERSION_PATTERN.fullmatch(template_words[index]) is not None
    )
