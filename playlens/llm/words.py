"""Tokenize texts into dictionary-encoded word IDs, so that string operations run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace."""
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalized(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
        raw_tokens = cls.split(texts)
        lowercase_vocab = pc.utf8_lower(
            pc.utf8_normalize(raw_tokens.vocabulary, "NFKC")
        )
        segmented_vocab = pc.replace_substring_regex(
            lowercase_vocab, r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])", r" \1 "
        )
        subtokens = cls.split(
            pc.replace_substring_regex(segmented_vocab, r"[^\pL\pN\pM]+", " ")
        )
        expanded_ids = pa.LargeListArray.from_arrays(
            subtokens.offsets, subtokens.ids
        ).take(raw_tokens.ids)
        return cls(
            expanded_ids.values.to_numpy(),
            expanded_ids.offsets.to_numpy()[raw_tokens.offsets],
            subtokens.vocabulary,
        )

    @classmethod
    def _from_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(
            encoded.indices.to_numpy().astype(np.int64), offsets, encoded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])
