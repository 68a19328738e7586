"""Batch tokenisation that produces the same token ids as the underlying tokenizer, several times faster.

In byte-level BPE, no token crosses the boundary before a word's leading space. Texts are split at those
boundaries so that each distinct word in a batch is encoded only once.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from wardbook.llm import arrays

ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenisation regex, and the bytes that map to themselves in its alphabet.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Outside Latin, Greek and Cyrillic, the Unicode versions in tiktoken and tokenizers may disagree on what is a letter.
_OTHER_SCRIPTS = r"[^\x00-\x{052F}]"
_MAX_PLAIN_WORD_LENGTH = 200
_WORD_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its merge ``ranks``, which map token bytes to ids.

    ``ranks`` is None unless rank-based merging is equivalent to the original tokenizer.
    """

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def of(cls, definition: str) -> "Vocabulary":
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            tokenizer.normalizer is not None
            or not isinstance(tokenizer.model, models.BPE)
            or not (
                isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
                and pre_tokenizer.use_regex
            )
            or pre_tokenizer.add_prefix_space
            or any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
        ):
            return cls(definition, None)
        model = json.loads(definition)["model"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + i): byte for i, byte in enumerate(unprintable)
        }
        tokens = [
            *char_to_byte,
            *("".join(pair).replace(" ", "") for pair in model["merges"]),
        ]
        ids = [model["vocab"].get(token, -1) for token in tokens]
        if ids[256:] != sorted(ids[256:]) or any(
            len(tokenizer.model.tokenize(token)) != 1 for token in tokens
        ):
            return cls(definition, None)
        return cls(
            definition,
            {
                bytes(map(char_to_byte.get, token)): rank
                for token, rank in zip(tokens, ids, strict=True)
            },
        )


class Encoder:
    """Encodes text without adding special tokens, truncating or padding."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_patterns = [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._unusual = "|".join([_OTHER_SCRIPTS, *added_patterns])
        self._merger = vocabulary.ranks and tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text."""
        if not self._merger:
            return (
                np.array(self._ids(text), ID_TYPE)
                for text in arrays.decode_strings(texts)
            )
        words, offsets = _split_before_words(texts)
        ids, counts = self._encode_distinct(words.dictionary)
        token_offsets = arrays.lengths_to_offsets(counts)
        indices_per_text = np.split(words.indices.to_numpy(), offsets[1:-1])
        return (
            ids[arrays.ranges(token_offsets[indices], counts[indices])]
            for indices in indices_per_text
        )

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        ids = [np.zeros(0, ID_TYPE)]
        counts = []
        fast_encode = self._merger.encode_ordinary
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            fallback_mask = (
                pc.match_substring_regex(batch, self._unusual)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                (
                    self._ids(word)
                    if needs_fallback or len(word) > _MAX_PLAIN_WORD_LENGTH
                    else fast_encode(word)
                )
                for word, needs_fallback in zip(
                    arrays.decode_strings(batch), fallback_mask, strict=True
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            counts += map(len, encoded)
        return np.concatenate(ids), np.array(counts, np.int64)


def _split_before_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each word's leading space; return the dictionary-encoded parts and per-text offsets."""
    content = np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
    )
    text_offsets = arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy())
    starts_word = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == arrays.SPACE) & starts_word[content[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)
