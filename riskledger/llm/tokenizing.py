"""Encode full texts as token IDs using a tokenizer file from the ``tokenizers`` library.

In DataFrames, token IDs are stored as binary values of little-endian unsigned 32-bit integers.
Use ``numpy.frombuffer(value, ID_TYPE)`` for a zero-copy read.
"""

import json
import os
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskledger.llm.arrays import from_list_array, lengths_to_offsets, to_list_array

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes of text per encoding batch, large enough that most words repeat within a batch.
ENCODING_BYTES = 4 << 20

_MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 256

# Lookup tables indexed by UTF-8 byte. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\n\r"))
_NEVER_WHITESPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_NEVER_LETTER = (_BYTES < 0x80) & ~_IS_LETTER


class Encoder:
    """Tokenizer wrapper that caches token IDs per word, with the same output as full-text encoding.

    A byte-level tokenizer pre-tokenizes with a fixed regex and never merges across those splits.
    Texts are therefore split where the regex is guaranteed to split, and each word's token IDs are
    cached up to a fixed memory limit. Other tokenizers fall back to encoding full texts.

    Special token strings are encoded as ordinary text, so a document cannot inject an end token.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._by_word = _splits_by_fixed_pattern(json.loads(definition))

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    @property
    def max_id(self) -> int:
        return len(self._token_bytes) - 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text offsets, appending ``end_id`` to each text."""
        texts = texts.fill_null("").cast(pa.large_string())
        if self._by_word:
            words, first_word_indices = _pretokenize(texts)
            dict_array = words.dictionary_encode()
            ids, offsets = from_list_array(
                self._look_up(dict_array.dictionary).take(dict_array.indices)
            )
            offsets = offsets[first_word_indices]
        else:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids, offsets = from_list_array(
                pa.array([enc.ids for enc in encodings], self._word_ids.type)
            )
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        return terminated_ids, offsets + np.arange(len(offsets))

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        query_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[query_indices[cache_hits]] = cache_hits
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())

        new_words = distinct.filter(is_miss)
        word_ids = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= _MEMO_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        flat_ids: list[int] = []
        for word_batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [list(word_batch)], is_pretokenized=True, add_special_tokens=False
            )
            flat_ids += encoding.ids
        # Each character of a byte-level token is one input byte, so lengths give word boundaries.
        ids = np.array(flat_ids, np.uint32)
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_starts),
        )


def _splits_by_fixed_pattern(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["special"] for token in definition["added_tokens"])
    )


def _pretokenize(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with each text's word offset.

    Splits fall before the last character of a whitespace sequence and after a sequence of letters.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    text_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[offsets - offsets[0]] = True
    is_boundary[:-2] |= (
        _IS_WHITESPACE[text_bytes[:-1]] & _NEVER_WHITESPACE[text_bytes[1:]]
    )
    is_boundary[1:-1] |= _IS_LETTER[text_bytes[:-1]] & _NEVER_LETTER[text_bytes[1:]]
    boundaries = np.flatnonzero(is_boundary) + offsets[0]
    words = pa.Array.from_buffers(
        texts.type, len(boundaries) - 1, [None, pa.py_buffer(boundaries), data_buffer]
    )
    return words, np.searchsorted(boundaries, offsets)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast the tokenizer definition at ``path``, or the default one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    return spark.sparkContext.broadcast(Tokenizer.from_file(path).to_str())


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, reusing its word cache across tasks."""
    return Encoder(definition)


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the token IDs between each pair of consecutive offsets into one binary value."""
    offset_buffer = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )
