"""Tokenize text with a ``tokenizers`` tokenizer, encoding each distinct word only once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from playlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunks,
    release_memory,
)

# A Latin word with an optional leading space. The byte-level pre-tokenizer never splits it, so BPE can run directly.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# This byte never occurs in valid UTF-8, so no BPE merge crosses it.
_SEPARATOR = 0xFF
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# The tokenizers library caches shorter strings, but concatenated words would never get a cache hit.
_MERGE_BYTES = 512
_BATCH_BYTES = 1 << 16

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SYMBOLS = np.arange(256, dtype="<u2")
_BYTE_SYMBOLS[[byte for byte in range(256) if byte not in _PRINTABLE]] = range(
    256, 512 - len(_PRINTABLE)
)


def encode(
    tokenizer: Tokenizer, texts: pa.Array | pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``texts`` without adding special tokens and return the flattened token ids and per-text offsets.

    Byte-level BPE never merges across the start of a word, so texts are split into words first. Other tokenizers
    receive whole texts. Null text is treated as empty.
    """
    data, offsets = flatten_bytes(texts)
    split_by_word = _is_byte_level_bpe(tokenizer)
    boundaries = (
        _find_word_boundaries(data, offsets) if split_by_word else np.unique(offsets)
    )
    words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()

    distinct_words = words.dictionary
    is_plain = (
        pc.match_substring_regex(distinct_words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        & split_by_word
    )
    encoded = pa.concat_arrays(
        [
            _apply_bpe_merges(tokenizer, distinct_words.filter(is_plain)),
            _encode_each(tokenizer, distinct_words.filter(~is_plain)),
        ]
    )
    release_memory()
    encoded_idx = (
        np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum()) - 1
    )
    tokens = encoded.take(encoded_idx[words.indices.to_numpy()])
    return tokens.values.to_numpy(), tokens.offsets.to_numpy()[
        np.searchsorted(boundaries, offsets)
    ].astype(np.int64)


def _is_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and all(
            token.content[0] == "<" and not set(token.content) & set(" .,")
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the pre-tokenizer always splits: a space before a word, or a period or comma after a letter."""
    is_word_start = data > ord(" ")
    for lead_byte in (*_UNICODE_SPACE_LEAD_BYTES, ord("<")):
        is_word_start &= data != lead_byte
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_word_start[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[offsets] = True
    return is_boundary.nonzero()[0]


def _apply_bpe_merges(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Apply only the BPE merges, to many words per call. This is more than twice as fast as the full pipeline."""
    data, offsets = flatten_bytes(words)
    symbols = (
        _BYTE_SYMBOLS[np.insert(data, offsets[1:], _SEPARATOR)]
        .tobytes()
        .decode("utf-16-le")
    )
    offsets = offsets + np.arange(len(offsets))
    strings = [
        symbols[offsets[chunk.start] : offsets[chunk.stop]]
        for chunk in iter_chunks(np.diff(offsets), _MERGE_BYTES)
    ]
    ids = _encode_each(
        Tokenizer(tokenizer.model), pa.array(strings, pa.string())
    ).values.to_numpy()
    separator_idx = (ids == tokenizer.token_to_id(chr(_SEPARATOR))).nonzero()[0]
    return pa.ListArray.from_arrays(
        np.append(0, separator_idx - np.arange(len(separator_idx))),
        np.delete(ids, separator_idx),
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids, counts = [np.empty(0, np.uint32)], []
    for chunk in iter_chunks(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
        strings = [
            text.decode(errors="replace")
            for text in texts[chunk].view(pa.binary()).to_pylist()
        ]
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        counts += map(len, encoded)
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), np.concatenate(ids))
