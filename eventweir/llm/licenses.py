"""Detect license texts and notices in documents using conditional compression.

The text around license keywords forms candidate blocks. A block is compressed with each template as a raw Zstandard
dictionary: the more of the template it contains, the more bytes are saved. The savings rank the templates but never
exclude one, since a short or repetitive block may save nothing even if it contains a notice verbatim. Every template
with enough of its words in the block is aligned with it word by word, which gives the exact differences in wording.
Case, punctuation, comment markers and line breaks are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.llm.license_texts import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from eventweir.llm.tables import doc_id, sanitized_text
from eventweir.llm.words import chunk_text_batches

MIN_SIMILARITY = 0.85

_SCHEMA = (
    "doc_id long, license string, start long, end long, saved_bytes long, similarity double, "
    "missing array<string>, added array<string>"
)
_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
# Templates with fewer words are short notices and must match exactly.
_MIN_FUZZY_MATCH_WORDS = 15


class LicenseMatch(NamedTuple):
    """A license found at code point offsets ``[start, end)``, with its word-level differences from the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per license match, with its ``doc_id`` and the ``LicenseMatch`` fields. Requires no shuffle.

    ``similarity`` is the number of matching words divided by the number of template and ``added`` words. A mismatch
    in a version or in a word such as "Lesser" is always rejected. Overlaps are resolved in favour of the match with
    the most matching and fewest differing words, with ties broken by template rank. Texts without a license, including
    null or empty ones, produce no rows. Each template must contain one of the keywords in ``cues``.
    """
    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    keyword_pattern = "(?i)" + "|".join(
        r"[\W_]+".join(map(re.escape, phrase.split())) for phrase in cues
    )
    if undetectable := [
        template.license
        for template in templates
        if not re.search(keyword_pattern, template.text)
    ]:
        raise ValueError(
            f"templates without a cue could never be found: {undetectable}"
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(templates, keyword_pattern, min_similarity)
        for chunk in chunk_text_batches(batches):
            candidates = chunk.filter(
                pc.match_substring_regex(chunk["text"], keyword_pattern)
            ).to_pylist()
            rows = [
                {"doc_id": row["doc_id"], **match._asdict()}
                for row in candidates
                for match in scanner.scan(row["text"])
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return docs.select(doc_id(), sanitized_text()).mapInArrow(scan_partition, schema)


class _Scanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keyword_pattern: str,
        min_similarity: float,
    ) -> None:
        self._cue = re.compile(keyword_pattern)
        self._min_similarity = min_similarity
        self._licenses = [template.license for template in templates]
        parsed = [self._parse(template.text) for template in templates]
        self._wordings = [words for words, _, _ in parsed]
        self._longest = max(map(len, self._wordings))
        # Upper bound on the distance, in words, from any template word to a keyword.
        self._reach = (
            max(
                int(np.diff([0, *keyword_indices, len(words)]).max())
                for words, _, keyword_indices in parsed
            )
            + 1
        )

        self._needed = [
            min_similarity if len(words) >= _MIN_FUZZY_MATCH_WORDS else 1
            for words in self._wordings
        ]
        self._compressors = [
            _make_compressor(_join_words(words)) for words in self._wordings
        ]
        self._unaided = _make_compressor(bytes(16))

    def scan(self, text: str) -> list[LicenseMatch]:
        words, spans, keyword_indices = self._parse(text)
        candidates = []
        for start, end in self._blocks(keyword_indices, len(words)):
            for template_id, saved_bytes in self._ranking(words[start:end]):
                candidates += self._confirm(
                    template_id, saved_bytes, words[start:end], spans[start:end]
                )
        matches = []
        covered = np.zeros(len(text), dtype=bool)
        for _, match in sorted(candidates, key=lambda candidate: -candidate[0]):
            if not covered[match.start : match.end].any():
                covered[match.start : match.end] = True
                matches.append(match)
        return sorted(matches, key=lambda match: match.start)

    def _parse(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the normalized words, their spans, and the indices of the words where a keyword starts."""
        word_matches = list(_WORD_PATTERN.finditer(text))
        spans = np.array(
            [word.span() for word in word_matches], dtype=np.int64
        ).reshape(-1, 2)
        keyword_indices = np.searchsorted(
            spans[:, 1], [hit.start() for hit in self._cue.finditer(text)], side="right"
        )
        return (
            [word[0].lower().replace("licence", "license") for word in word_matches],
            spans,
            keyword_indices,
        )

    def _blocks(
        self, keyword_indices: np.ndarray, word_count: int
    ) -> Iterator[tuple[int, int]]:
        """Yield word ranges near keywords, splitting long ones into windows that overlap by more than any template."""
        overlap = int(self._longest / self._min_similarity) + 1
        for cluster in (
            np.split(
                keyword_indices,
                np.flatnonzero(np.diff(keyword_indices) > 2 * self._reach) + 1,
            )
            if len(keyword_indices)
            else ()
        ):
            start = max(cluster[0] - self._reach, 0)
            end = min(cluster[-1] + self._reach, word_count)
            for window_start in range(start, max(end - overlap, start + 1), overlap):
                yield window_start, min(window_start + 2 * overlap, end)

    def _ranking(self, words: list[str]) -> list[tuple[int, int]]:
        """Return a block's candidate templates and the bytes each one saves, largest saving first."""
        block = _join_words(words)
        sizes = np.array(
            [len(compressor.compress(block)) for compressor in self._compressors]
        )
        saved_bytes = len(self._unaided.compress(block)) - sizes
        ranked_ids = np.argsort(-saved_bytes, kind="stable").tolist()
        block_words = set(words)
        return [
            (i, int(saved_bytes[i]))
            for i in ranked_ids
            if self._may_match(i, block_words)
        ]

    def _may_match(self, template_id: int, block_words: set[str]) -> bool:
        """Check that enough template words are in the block. Their fraction is an upper bound on the similarity."""
        template_words = self._wordings[template_id]
        return (
            sum(map(block_words.__contains__, template_words)) / len(template_words)
            >= self._needed[template_id]
        )

    def _confirm(
        self, template_id: int, saved_bytes: int, words: list[str], spans: np.ndarray
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield each match of the template in the block, scored as matching words minus differing words."""
        template_words = self._wordings[template_id]
        threshold = self._needed[template_id]
        while self._may_match(template_id, set(words)):
            start, end, missing, added = _align(template_words, words)
            matched_count = len(template_words) - len(missing)
            similarity = matched_count / (len(template_words) + len(added))
            if similarity < threshold:
                return
            if DISTINGUISHING_WORDS.isdisjoint(missing + added) and not any(
                word[0].isdigit() for word in missing
            ):
                span = int(spans[start, 0]), int(spans[end - 1, 1])
                match = LicenseMatch(
                    self._licenses[template_id],
                    *span,
                    saved_bytes,
                    similarity,
                    missing,
                    added,
                )
                yield matched_count - len(missing) - len(added), match
            words[start:end] = [""] * (end - start)


def _align(
    template_words: list[str], words: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Return the range of ``words`` that best matches ``template_words``, and its missing and added words."""
    runs = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()[:-1]
    # Pick the consecutive runs that maximize matching words minus gap words, which excludes isolated matches.
    best_chain, best_score, chain, score = [], 0, [], 0
    for run in runs:
        gap = run.b - chain[-1].b - chain[-1].size if chain else 0
        chain, score = (
            ([*chain, run], score - gap + run.size)
            if score > gap
            else ([run], run.size)
        )
        if score > best_score:
            best_chain, best_score = chain, score
    matched = {i for run in best_chain for i in range(run.a, run.a + run.size)}
    missing = [word for i, word in enumerate(template_words) if i not in matched]
    added = [
        word
        for run, next_run in pairwise(best_chain)
        for word in words[run.b + run.size : next_run.b]
    ]
    return best_chain[0].b, best_chain[-1].b + best_chain[-1].size, missing, added


def _join_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with fixed parameters, since Zstandard would otherwise choose them by dictionary size."""
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=12,
        chain_log=12,
        search_log=3,
        min_match=6,
        strategy=zstandard.STRATEGY_LAZY,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
