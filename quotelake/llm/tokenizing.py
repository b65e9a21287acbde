"""Encode text as little-endian uint32 token ids using a Hugging Face `tokenizers` file."""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

# The cache never evicts, since the first words a worker sees tend to be the most frequent.
_MAX_CACHED_WORDS = 750_000
# Uncached words are tokenized in batches of this size, with the separator after each word.
_WORDS_PER_CALL = 256
_SEPARATOR = b" ` "
# Only Latin-1 letters are matched and lowercased, as tokenizers disagree on other characters.
_PLAIN_WORD = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?]*)$"
# Exercises every text feature that word-level encoding assumes has no effect on the ids.
_PROBE_TEXT = " It's  NOT one,\ttwo.\r\nThree\x0bfour\x0c(5.6), Nor.,. seven.. ÉTÉ!! Süß?;: \n".encode()


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes UTF-8 texts using a tokenizer's JSON definition, without adding special tokens.

    A tokenizer that ignores case and whitespace and splits off punctuation gives a word the same
    ids in any context. In that case each distinct word is tokenized once and cached, which is
    several times faster than tokenizing each text. Other tokenizers fall back to whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._word_ids = pa.array([], pa.binary())
        self._separator_ids = np.frombuffer(self._ids_of(_SEPARATOR), "<u4")
        probe = pa.array([_PROBE_TEXT])
        self._goes_by_word = self._encode_by_word(probe).equals(
            self._encode_each(probe)
        )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids for each text."""
        return (
            self._encode_by_word(texts)
            if self._goes_by_word
            else self._encode_each(texts)
        )

    def _encode_by_word(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        dict_array = words.values.dictionary_encode()
        stems, punctuation = _normalize_words(dict_array.dictionary)
        ids = self._look_up(pa.concat_arrays([stems, punctuation]).view(pa.binary()))
        word_ids = pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], b""
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, word_ids.take(dict_array.indices)
        )
        return pc.binary_join(ids_by_text, b"")

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        # Put cached words first so they keep their dictionary indices and new words are appended.
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()[
            len(self._words) :
        ]
        batch_starts = range(
            len(self._words), len(dict_array.dictionary), _WORDS_PER_CALL
        )
        batches = (
            dict_array.dictionary.slice(start, _WORDS_PER_CALL)
            for start in batch_starts
        )
        all_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_together, batches)]
        )
        self._words = dict_array.dictionary[:_MAX_CACHED_WORDS]
        self._word_ids = all_ids[:_MAX_CACHED_WORDS]
        return all_ids.take(dict_array.indices)

    def _encode_together(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words in one tokenizer call, or individually if any yields the separator's id."""
        joined = _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), b""])
        ids = np.frombuffer(self._ids_of(joined), "<u4")
        is_separator = np.isin(ids, self._separator_ids)
        if is_separator.sum() != len(words):
            return self._encode_each(words)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        offsets = (np.append(0, ends) * ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _encode_each(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        return pa.array(
            map(self._ids_of, texts.to_numpy(zero_copy_only=False)), pa.binary()
        )

    def _ids_of(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoding.ids)


def _normalize_words(words: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
    """Split plain words into lowercase stems and trailing punctuation. Leave others unchanged."""
    stems, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
    return pc.coalesce(pc.utf8_lower(stems), words), punctuation.fill_null("")
