"""Tokenization of documents into pieces of token ids that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventweir.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from eventweir.llm.tables import doc_id, sanitized_text
from eventweir.llm.words import chunk_text_batches

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_400_000

_CHUNK_BYTES = 3 << 20
_WORDS_PER_CALL = 500
_MAX_CACHE_CHUNKS = 100


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of ``capacity`` ids. The last piece may be shorter.

    The output columns are ``doc_id``, a zero-based ``piece`` index, ``start`` within the document, ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only ``eos_id``. ``tokenizer_file``
    is a ``tokenizers`` library file and is only needed on the driver. No other special tokens are added; special
    token strings within a text are encoded to their ids, which is the library's default.

    Set ``by_words`` for a tokenizer that drops whitespace and never merges across it. Each distinct word is then
    encoded once per Python worker, which gives the same ids many times faster.
    """
    # A worker reuses a broadcast value across tasks, so it also serves as the per-worker cache.
    cache_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = cache_broadcast.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer.from_str(cache["definition"])
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            ids, offsets = (_encode_by_words if by_words else _encode_full_texts)(
                chunk["text"], cache
            )
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                capacity,
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        tokenize_partition, schema
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[row_indices] - piece_indices * capacity, capacity)
    columns = [
        doc_ids.take(row_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        pack(ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _encode_full_texts(texts: pa.Array, cache: dict) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        cache["tokenizer"].encode(text, add_special_tokens=False)
        for text in texts.to_pylist()
    )
    ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
    return np.concatenate(ids), lengths_to_offsets(
        [len(token_ids) for token_ids in ids]
    )


def _encode_by_words(texts: pa.Array, cache: dict) -> tuple[np.ndarray, np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids, offsets = unpack(
        _get_word_token_ids(dict_encoded.dictionary, cache).take(dict_encoded.indices),
        ID_TYPE,
    )
    return ids, offsets[words.offsets.to_numpy()]


def _get_word_token_ids(words: pa.Array, cache: dict) -> pa.Array:
    """Return packed token ids for distinct ``words``. The cache keeps the first words seen, usually the frequent ones."""
    cached = cache.get("words") or pa.table(
        {"word": words[:0], "ids": pa.array([], pa.binary())}
    )
    word_indices = pc.index_in(cached["word"], words)
    hit_indices = word_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(words)), hit_indices)
    new_entries = pa.table(
        {
            "word": words.take(miss_indices),
            "ids": _encode_words(words.take(miss_indices), cache["tokenizer"]),
        }
    )
    if len(cached) < MAX_CACHED_WORDS and cached.nbytes < 64 * MAX_CACHED_WORDS:
        updated = pa.concat_tables([cached, new_entries])
        cache["words"] = (
            updated.combine_chunks()
            if updated["word"].num_chunks > _MAX_CACHE_CHUNKS
            else updated
        )
    ids = pa.concat_arrays(
        [
            *cached["ids"].filter(word_indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
    )
    return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    ids, token_counts = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        token_counts += np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        ).tolist()
    return pack(np.array(ids, ID_TYPE), lengths_to_offsets(token_counts))
