"""Vectorized tokenization of text batches into arrays of token hashes, for use within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventweir.llm.arrays import lengths_to_offsets, mix64, find_run_offsets, unpack

WHITESPACE = " \t\n\v\f\r"
CHUNK_BYTES = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15

_SPACE = ord(" ")
# Byte translation tables that lowercase A-Z and map token delimiters to spaces.
_WHITESPACE_TRANSLATION = bytes(
    _SPACE if chr(byte) in WHITESPACE else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_LONG_WORD_BYTES = 24


@dataclass(frozen=True)
class TokenHashes:
    """Token hashes for a batch of texts. The tokens of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each token, and a mask of those that end within their text."""
        hashes = self.hashes.copy()
        for offset in range(1, n):
            hashes *= np.uint64(HASH_BASE)
            hashes[:-offset] += self.hashes[offset:]
        return mix64(hashes), np.arange(len(hashes)) + n <= np.repeat(
            self.bounds[1:], self.counts
        )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about ``chunk_bytes`` bytes of ``text`` to bound task memory. Texts are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(find_run_offsets(end_offsets // chunk_bytes)):
            yield batch.slice(start, stop - start)


def tokenize_whitespace(texts: pa.Array) -> TokenHashes:
    """Tokenize on ASCII whitespace, lowercasing A-Z."""
    return _TokenSpans(texts, _WHITESPACE_TRANSLATION).words()


def tokenize_terms(texts: pa.Array) -> TokenHashes:
    """Tokenize into lowercased runs of letters and digits. Each Chinese or Japanese character is its own term."""
    return _find_term_spans(texts).words()


def tokenize_terms_and_stems(
    texts: pa.Array, stem_bytes: Iterable[int]
) -> list[TokenHashes]:
    """Return term hashes, then prefix hashes for each length in ``stem_bytes`` (at most 8), skipping shorter terms."""
    spans = _find_term_spans(texts)
    return [spans.words(), *map(spans.stems, stem_bytes)]


def _find_term_spans(texts: pa.Array) -> _TokenSpans:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
    )
    return _TokenSpans(
        pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        ),
        _PUNCTUATION_TRANSLATION,
    )


class _TokenSpans:
    """Token offsets and lengths within the normalized bytes of a batch of texts."""

    def __init__(self, texts: pa.Array, translation: bytes) -> None:
        data, offsets = unpack(texts, np.uint8)
        text_slices = (data[start:stop] for start, stop in pairwise(offsets.tolist()))
        # Prefix each text with a space, and pad the end so an eight-byte read from any token stays in bounds.
        self._data = b" ".join([b"", *text_slices, b" " * 8]).translate(translation)
        self._eights = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        in_token = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._bounds = np.searchsorted(self._starts, offsets + np.arange(len(offsets)))

    def words(self) -> TokenHashes:
        """Hash short tokens in vectorized eight-byte blocks, and the few long tokens individually."""
        starts, lengths = self._starts, self._lengths
        hashes = lengths.view(np.uint64) * np.uint64(HASH_BASE)
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            block = self._eights[starts[pending] + offset] & _PREFIX_MASKS.take(
                lengths[pending] - offset, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = np.flatnonzero(lengths > offset + 8)
        spans = zip(
            starts[pending].tolist(), (starts[pending] + lengths[pending]).tolist()
        )
        long_tokens = (self._data[start:stop] for start, stop in spans)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_tokens), np.uint64
        )
        return TokenHashes(hashes, self._bounds)

    def stems(self, length: int) -> TokenHashes:
        """Hash token prefixes of ``length`` bytes. A stem hashes differently from an identical whole token."""
        has_stem = self._lengths >= length
        hashes = mix64(self._eights[self._starts[has_stem]] & _PREFIX_MASKS[length])
        return TokenHashes(hashes, lengths_to_offsets(has_stem)[self._bounds])
