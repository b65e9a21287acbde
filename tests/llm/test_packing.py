"""Tests that sequence packing round-trips token IDs exactly and keeps padding bounded."""

import json
import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import tokenizing
from quotelake.llm.packing import PackingConfig, pack_documents
from quotelake.llm.queries import packed_pieces, tokenizer_file
from quotelake.llm.tokenizing import Encoder, pack_ids
from tests.llm.corpus import EDGE_CASE_ROWS, documents_table, prose
from tests.support import collect_rows, table

FRAGMENTS = [*"aZ7.,' \n\t\x0b\x1c\x85\xa0éİΣß字́̌", "'s", "It", "<|endoftext|>", "J"]
FRAGMENTS += [*"ÉÿÞ×µ!?;:`"]


@cache
def loaded(name="word_bpe_49k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def encode_texts(encoder, *texts):
    return encoder.encode(pa.array([text.encode() for text in texts])).to_pylist()


def get_reference_token_ids(text):
    return [*loaded()[0].encode(text or "", add_special_tokens=False).ids, 2]


def get_packing_layout(spark, lengths, config):
    """Pack one partition of documents of `lengths`; return (doc_id, length) pairs per sequence."""
    rows = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    documents_df = table(spark, "doc_id int, text string", rows).coalesce(1)
    sequences_df = pack_documents(documents_df, tokenizer_file(), config).orderBy(
        "sequence_id"
    )
    return [
        [(piece.doc_id, piece.length) for piece in row.pieces]
        for row in sequences_df.collect()
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_encoder_matches_reference_tokenizer(name, text):
    tokenizer, encoder = loaded(name)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_texts(encoder, text, "", text) == [
        pack_ids(expected),
        b"",
        pack_ids(expected),
    ]


def test_encoder_matches_tokenizer_for_all_latin_1_characters():
    texts = [f"{char} A{char} {char}b?! a{char}b," for char in map(chr, range(256))]
    assert encode_texts(loaded()[1], *texts) == [
        pack_ids(get_reference_token_ids(text)[:-1]) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_CACHED_WORDS", 20)
    for text in (prose(seed, 200) for seed in range(3)):
        assert encode_texts(loaded()[1], text) == [
            pack_ids(get_reference_token_ids(text)[:-1])
        ]


def test_encoder_disables_tokenizer_truncation():
    config = json.loads(Path(tokenizer_file()).read_text(encoding="utf-8"))
    config["truncation"] = {"max_length": 1, "strategy": "LongestFirst", "stride": 0}
    assert encode_texts(Encoder(json.dumps(config)), "12345") == [
        pack_ids(get_reference_token_ids("12345")[:-1])
    ]


def test_packs_each_token_once_and_fills_nearly_all_sequences(spark):
    rows = [
        (doc_id, prose(doc_id, doc_id % 90)) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    config = PackingConfig(max_tokens=256, open_windows=4, max_padding=8, pad_id=7)
    documents_df = documents_table(spark, rows).repartition(16)
    sequences = pack_documents(documents_df, tokenizer_file(), config).collect()

    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            indexed_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens <= 256
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [7] * (256 - offset))
    encoded = [(doc_id, get_reference_token_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < config.min_tokens for sequence in sequences) <= 2


def test_uses_best_fit_or_evicts_fullest_window(spark):
    config = PackingConfig(max_tokens=10, open_windows=2, max_padding=3)
    layout = get_packing_layout(spark, [5, 7, 2, 8, 4], config)
    assert layout == [[(1, 7), (2, 2)], [(0, 5), (4, 4)], [(3, 8)]]


def test_splits_documents_to_avoid_padding(spark):
    layout = get_packing_layout(
        spark, [6] * 20, PackingConfig(max_tokens=10, open_windows=3, max_padding=0)
    )
    assert [sum(length for _, length in pieces) for pieces in layout] == [10] * 12


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents_table(spark, []), tokenizer_file()).isEmpty()


def test_query_returns_correct_checksum_for_each_piece(spark, sample_archive, ask):
    ids = {
        doc_id: get_reference_token_ids(text)
        for doc_id, text in collect_rows(ask("SELECT doc_id, text FROM documents"))
    }
    doc_offsets = defaultdict(int)
    seq_lengths = Counter()
    for piece in sorted(packed_pieces(spark, sample_archive).collect()):
        token_ids = ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[piece.start :][: piece.length])
        )
        doc_offsets[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(
        seq_lengths.values()
    ) <= 4096 and seq_lengths.total() > 0.99 * 4096 * len(seq_lengths)
