"""The structures and searches that run inside tasks, against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from eventweir.llm.bins import best_fit_decreasing, improve_packing
from eventweir.llm.bloom import LogFrequencyFilter
from eventweir.llm.cuckoo import CuckooFilter
from eventweir.llm.divide_skip import InvertedIndex, merge_skip
from eventweir.llm.tiling import find_greedy_tiles
from eventweir.llm.words import tokenize_whitespace, tokenize_terms
from tests.llm.corpora import split_words


def random_keys(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "é", "É", "\0", " ", "\n", "\x1c", "12345678"])
        ).map("".join)
    )
)
def test_words_hash_alike_exactly_if_they_are_equal(texts):
    words = tokenize_whitespace(pa.array(["left out", *texts]).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_terms_ignore_case_and_punctuation_in_any_script():
    dressed, plain = (
        tokenize_terms(pa.array([text])).hashes
        for text in ("«ÉTÉ», it’s 3.5—漢字!", "été it s 3 5 漢 字")
    )
    assert dressed.tolist() == plain.tolist() and len(plain) == 7


def test_log_frequency_counts_are_never_too_low_and_seldom_too_high():
    keys = random_keys(20_000)
    counts = np.random.default_rng(0).zipf(1.8, 20_000)
    stored = LogFrequencyFilter.from_bytes(
        LogFrequencyFilter.of(keys, counts, bits_per_entry=10).to_bytes()
    )
    ratios = stored.look_up(keys) / counts
    assert ratios.min() > 2**-0.5
    assert (ratios > 2**0.5).mean() < 0.025
    assert (stored.look_up(random_keys(20_000, seed=1)) > 0).mean() < 0.025


def test_a_cuckoo_filter_forgets_deleted_keys_and_keeps_the_others():
    keys = random_keys(3600)
    cuckoo = CuckooFilter.empty(1024)
    cuckoo.insert(keys)
    assert cuckoo.look_up(keys).all() and not cuckoo.stash
    cuckoo.delete(keys[::2])
    assert cuckoo.look_up(keys[1::2]).all() and cuckoo.look_up(keys[::2]).sum() <= 2


def test_an_overfull_cuckoo_filter_loses_no_key():
    keys = random_keys(60)
    cuckoo = CuckooFilter.empty(4)
    cuckoo.insert(keys)
    cuckoo = CuckooFilter.from_bytes(bytearray(cuckoo.to_bytes()))
    assert cuckoo.stash and cuckoo.look_up(keys).all()
    cuckoo.delete(keys)
    assert not cuckoo.stash and not cuckoo.table.any()


@given(st.lists(st.sets(st.integers(0, 20)), max_size=8), st.integers(1, 6))
def test_merge_skip_finds_the_values_on_enough_lists(lists, threshold):
    counts = Counter(value for values in lists for value in values)
    expected = sorted(entry for entry in counts.items() if entry[1] >= threshold)
    assert merge_skip([sorted(values) for values in lists], threshold) == expected


@given(st.integers(0, 10**6), st.integers(1, 60), st.floats(0.05, 0.95))
def test_divide_skip_finds_the_sets_with_the_required_overlap(seed, count, density):
    draw = np.random.default_rng(seed)
    holds = draw.random((count + 1, 40)) < density * draw.uniform(0.5, 1.5, 40)
    holds[:, 0] = True
    query, *sets = map(np.flatnonzero, holds)
    overlaps = (holds[1:] & holds[0]).sum(axis=1)
    required = np.maximum(overlaps + draw.integers(-1, 2, count), 1)
    allowed = draw.random(count) < draw.random()
    found = InvertedIndex(sets).search(query, required, allowed)
    assert found.tolist() == np.flatnonzero(allowed & (overlaps >= required)).tolist()


def brute_force_tiles(
    item: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_length - 1, -1):
        for start in range(len(item) - length + 1):
            for other in range(len(text) - length + 1):
                if item[start : start + length] == text[other : other + length]:
                    item[start : start + length], text[other : other + length] = [
                        -1
                    ] * length, [-2] * length
                    tiles.append((start, other, length))
    return tiles


@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_tiling_marks_the_longest_matches_first(item, text, min_length):
    hashes = random_keys(3)
    assert find_greedy_tiles(
        hashes[item], hashes[text], min_length
    ) == brute_force_tiles(item, text, min_length)


def test_tiling_a_text_of_one_repeated_word_is_quick():
    word = random_keys(1)
    assert find_greedy_tiles(word.repeat(5000), word.repeat(500_000), 4) == [
        (0, 0, 5000)
    ]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_keeps_every_item_and_never_makes_things_worse(lengths):
    def fills(bins):
        return [sum(lengths[item] for item in items) for items in bins]

    start = best_fit_decreasing(lengths, 30)
    better = improve_packing(start, lengths, 30)
    assert sorted(item for items in better for item in items) == list(
        range(len(lengths))
    )
    assert all(0 < fill <= 30 for fill in fills(better))
    assert (
        len(better) <= len(start)
        and np.square(fills(better)).sum() >= np.square(fills(start)).sum()
    )


def test_exchanges_save_bins_that_best_fit_wastes():
    lengths = [4, 4, 3, 3, 3, 3] * 50
    start = best_fit_decreasing(lengths, 10)
    assert (len(start), len(improve_packing(start, lengths, 10))) == (117, 100)
