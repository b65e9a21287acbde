"""Tests for word and n-gram hashing, dense spans, text batching and the Hamming index."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.documents import iter_text_batches
from quotelake.llm.hamming import MultiIndex
from quotelake.llm.terms import in_dense_span, split_words


def get_term_strings(texts, terms):
    return [
        texts[i][start:end]
        for i, start, end in zip(terms.text_no, terms.starts, terms.ends)
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("abAé1 .\n", max_size=30), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n):
    terms = split_words([text.encode() for text in texts]).ngrams(n)
    words_by_text = [re.findall(r"\w+", text.lower()) for text in texts]
    expected = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in words_by_text
    ]
    ngrams = sum(expected, [])
    assert terms.counts().tolist() == list(map(len, expected))
    assert [
        tuple(re.findall(r"\w+", term.lower()))
        for term in get_term_strings(texts, terms)
    ] == ngrams
    assert (
        len(set(zip(terms.hashes, ngrams)))
        == len(set(ngrams))
        == len(set(terms.hashes))
    )


def test_each_ideograph_is_tokenized_as_a_word():
    texts = ["中文ab字"]
    assert get_term_strings(texts, split_words([texts[0].encode()])) == [
        "中",
        "文",
        "ab",
        "字",
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.booleans(), max_size=25), st.sampled_from([0.5, 0.6, 2 / 3, 1.0]))
def test_dense_spans_match_brute_force(hits, min_density):
    spans = [range(start, end) for end in range(len(hits) + 1) for start in range(end)]
    dense_spans = [
        span for span in spans if sum(hits[i] for i in span) / len(span) >= min_density
    ]
    expected = [
        any(position in span for span in dense_spans) for position in range(len(hits))
    ]
    assert in_dense_span(np.array(hits, bool), min_density).tolist() == expected


def test_batching_preserves_order_and_does_not_split_texts():
    texts = [b"", b"x" * 2_000_000, b"y", b"", *[b"z" * 100_000] * 9]
    batches = list(iter_text_batches(pa.array(texts)))
    assert sum(batches, []) == texts and len(batches) == 3


@pytest.mark.parametrize("radius", [0, 1, 3, 8, 17])
def test_multi_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(2**64, size=30, dtype=np.uint64), 2)
    bits_to_flip = [rng.choice(64, i % (radius + 3), replace=False) for i in range(600)]
    masks = np.array(
        [sum(1 << int(bit) for bit in bits) for bits in bits_to_flip], np.uint64
    )
    queries = np.tile(fingerprints, 10) ^ masks
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = [
        [*pair, distances[tuple(pair)]] for pair in np.argwhere(distances <= radius)
    ]
    assert MultiIndex(fingerprints, radius).search(queries) == expected
