"""Tests for tokenization, sequence packing and reconstructing documents from packed sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventweir.llm import tokens
from eventweir.llm.packing import pack_pieces, assemble_sequences
from eventweir.llm.tokens import tokenize_and_split
from tests.feeds import sort_nulls_first, collect_sorted_rows
from tests.llm.corpora import make_documents_df, edge_case_documents, table


@pytest.mark.parametrize(
    ("file", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_token_ids(spark, monkeypatch, file, by_words):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 200)
    rng = random.Random(0)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    fragments = [
        "It",
        "'s",
        " ",
        " ",
        "\n",
        "\v",
        "\x1c",
        " ",
        "É",
        "́",
        "Σ",
        "42",
        "?!",
        "😀",
        "<|endoftext|>",
    ]
    docs = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(70)))) for i in range(150)
    ]
    docs += [
        (1000 + count, "a " * count) for count in (62, 63, 64, 127)
    ] + edge_case_documents()
    tokenizer, expected = Tokenizer.from_file(tokenizer_path), []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start // 64, start, token_ids[start:][:64].tobytes())
            for start in range(0, len(token_ids), 64)
        ]

    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, docs), tokenizer_path, 64, 0, by_words
        ),
        64,
        pieces_per_group=60,
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    unpacked = [
        (*piece, sequences[sequence_id][4 * offset :][: 4 * length])
        for *piece, sequence_id, offset, length in placements
    ]
    assert sort_nulls_first(unpacked) == sort_nulls_first(expected)
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == sum(len(piece[3]) for piece in expected)


def test_packing_is_contiguous_and_near_lower_bound(spark):
    rng = random.Random(1)
    lengths = [
        min(int(rng.lognormvariate(6.2, 0.9)) + 1, 2048) for _ in range(4000)
    ] + [700] * 2000
    pieces_df = table(spark, zip(lengths), "length long").withColumns(
        {name: F.lit("x") for name in ("offset", "group")}
    )
    placements_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        pack_pieces(pieces_df, 2048, 1500), "sequence_id", "offset", "length"
    ):
        placements_by_sequence[sequence_id].append((offset, length))
    for placements in placements_by_sequence.values():
        *offsets, total_length = accumulate(
            (length for _, length in placements), initial=0
        )
        assert [offset for offset, _ in placements] == offsets and total_length <= 2048
    assert sum(map(len, placements_by_sequence.values())) == len(lengths)
    assert len(placements_by_sequence) <= 1.005 * sum(lengths) / 2048


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(table(spark, [(length,)], "length long"), 10)
