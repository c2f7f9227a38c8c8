"""Batch text tokenization using a Hugging Face ``tokenizers`` file."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.llm.arrays import to_binary_array, sizes_to_offsets, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_TEXT = 128


class Encoder:
    """Encodes texts to the same IDs as the underlying tokenizer, without adding special tokens.

    Byte-level BPE never merges a non-whitespace character with the whitespace after it, so texts
    are split at those boundaries and each distinct word is tokenized once. Other tokenizer types
    fall back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._tokenize(texts)
        data, offsets = flatten_bytes(texts)
        split_mask = _safe_split_mask(data)
        split_mask[offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        ids, id_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cache_keys = words.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._cache.get, cache_keys)), pa.large_binary())
        new_words = words.filter(cached.is_null())
        new_ids = self._tokenize_words(new_words)
        if free_slots := _MAX_CACHED_WORDS - len(self._cache):
            entries = zip(
                new_words[:free_slots].to_pylist(), new_ids[:free_slots].to_pylist()
            )
            self._cache.update(
                entry for entry in entries if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
            )
        return pc.replace_with_mask(cached, cached.is_null(), new_ids)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating them where safe to reduce per-text tokenizer overhead."""
        data, offsets = flatten_bytes(words)
        is_boundary = ~_safe_split_mask(data)[offsets]
        is_boundary[::_WORDS_PER_TEXT] = True
        ids, _ = self._tokenize(
            to_binary_array(data, offsets[is_boundary]).cast(pa.large_string())
        )
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, sizes_to_offsets(list(map(len, encodings)))


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths by ID, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens.values())
        and all(
            token.content.split() == [token.content] for token in added_tokens.values()
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    for token, token_id in vocabulary.items():
        byte_lengths[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )
    return byte_lengths


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark the offsets where a space or newline follows a known non-whitespace character."""
    non_whitespace = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = non_whitespace[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return split_mask
