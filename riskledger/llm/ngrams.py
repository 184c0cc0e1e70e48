"""Vectorized 64-bit hashing of words and word n-grams over batches of texts.

Tokenization is defined by an *alphabet*: a lookup table from each code point to the code used for
hashing. Separators map to zero, and characters that form a word on their own have
``_STANDALONE_FLAG`` set.
"""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskledger.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

_STANDALONE_FLAG = 1 << 24

# Code point ranges of scripts written without spaces: kana and Han ideographs.
_CJK_RANGES = (slice(0x3040, 0x3100), slice(0x3400, 0xA000), slice(0x20000, 0x32400))

# Cased letters, marks, whitespace and symbols are all in the first two Unicode planes.
_SYMBOLS_END = 0x20000

# SplitMix64 constants.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of a batch of texts, stored as flat arrays."""

    hashes: np.ndarray
    offsets: np.ndarray  # the words of text i are at offsets[i]:offsets[i + 1]
    rows: np.ndarray  # index of the text containing each word
    starts: np.ndarray  # offset of each word within its text, in code points
    lengths: np.ndarray


@cache
def spaced_words() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and lowercases A to Z."""
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    codes[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    codes[list(b" \t\n\v\f\r")] = 0
    return codes


@cache
def words_and_signs() -> np.ndarray:
    """Return a case-sensitive alphabet whose words are alphanumeric runs and single symbols."""
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    for code_point in range(_SYMBOLS_END):
        if chr(code_point).isspace():
            codes[code_point] = 0
        elif unicodedata.category(chr(code_point))[0] not in "LMN":
            codes[code_point] |= _STANDALONE_FLAG
    for cjk_range in _CJK_RANGES:
        codes[cjk_range] |= _STANDALONE_FLAG
    return codes


@cache
def folded_words() -> np.ndarray:
    """Return an alphabet that lowercases alphanumeric runs and splits on punctuation."""
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    codes[:_SYMBOLS_END] = [
        ord(char.lower()[0]) + 1 if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(_SYMBOLS_END))
    ]
    for cjk_range in _CJK_RANGES:
        codes[cjk_range] |= _STANDALONE_FLAG
    return codes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place."""
    for multiplier in _MIX_MULTIPLIERS:
        values *= multiplier
        values ^= values >> np.uint64(31)
    return values


def split_words(texts: pa.Array | list[str], alphabet: np.ndarray) -> Words:
    """Split each text into words and hash them. Null texts produce no words."""
    strings = texts if isinstance(texts, list) else texts.fill_null("").to_pylist()
    joined = f" {' '.join(strings)} "
    codes = alphabet.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))

    in_word = codes != 0
    is_joinable = in_word & (codes < _STANDALONE_FLAG)
    is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts

    # A word's hash is the sum of the hashes of its (position, code) pairs.
    char_hashes = concat_ranges(0, lengths).view(np.uint64)
    char_hashes *= _HASH_STEP
    char_hashes += codes[in_word]
    prefix_sums = np.cumsum(_mix_bits(char_hashes), out=char_hashes)[
        np.cumsum(lengths) - 1
    ]
    hashes = np.diff(prefix_sums, prepend=np.uint64(0))

    text_starts = lengths_to_offsets([len(text) + 1 for text in strings])
    offsets = np.searchsorted(starts, text_starts)
    rows = np.repeat(np.arange(len(strings)), np.diff(offsets))
    return Words(hashes, offsets, rows, starts - text_starts[rows], lengths)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of ``size`` hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = np.full(num_windows, size, np.uint64)
    for offset in range(size):
        combined *= _HASH_STEP
        combined += hashes[offset : offset + num_windows]
    return _mix_bits(combined)


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first-word index of every n-gram contained in a single text."""
    hashes = window_hashes(words.hashes, size)
    start_indices = np.flatnonzero(words.rows[: len(hashes)] == words.rows[size - 1 :])
    return hashes[start_indices], start_indices


def winnowed_ngrams(words: Words, size: int, window_size: int) -> np.ndarray:
    """Return the start indices of the minimum-hash n-grams over windows of ``window_size`` words.

    Identical windows select the same n-gram, and adjacent windows usually do.
    """
    hashes = window_hashes(words.hashes, size)
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window_size - size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    within_one_text = words.rows[: len(minima)] == words.rows[window_size - 1 :]
    start_indices = (minima[within_one_text] & 0xFFFFFFFF).view(np.int64)
    return start_indices[run_start_mask(start_indices)]
