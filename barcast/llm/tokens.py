"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from barcast.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_text_chunks,
    lengths_to_offsets,
)
from barcast.llm.documents import doc_id, text_or_empty

TOKEN_ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# A task clears its token id cache once it holds more than this many words.
_WORD_CACHE_SIZE = 1_500_000

_CHUNK_BYTES = 8 << 20

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split only documents longer than ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Every piece of a document after the first has exactly ``max_tokens`` tokens.
    ``tokenizer_file`` is a JSON file for the tokenizers library; it is read on the driver and broadcast to executors.

    A null or empty text yields the single token ``eos_token_id``. Duplicate rows each yield their own pieces, null
    ids stay null, and other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachedWordEncoder(tokenizer_broadcast.value)
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                encoded = [
                    ids + eos_token_id.to_bytes(TOKEN_ID_BYTES, "little")
                    for ids in encoder.encode(texts)
                ]
                rows = [
                    piece
                    for ids in encoded
                    for piece in _split_into_pieces(next(doc_ids), ids, max_tokens)
                ]
                dtypes = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*rows), dtypes, strict=True)
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )
            pa.default_memory_pool().release_unused()

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def _split_into_pieces(
    document_id: int | None, ids: bytes, max_tokens: int
) -> Iterator[tuple]:
    num_tokens = len(ids) // TOKEN_ID_BYTES
    boundaries = [
        0,
        *range((num_tokens - 1) % max_tokens + 1, num_tokens + 1, max_tokens),
    ]
    for piece_index, (start, end) in enumerate(pairwise(boundaries)):
        yield document_id, piece_index, start, end - start, ids[
            start * TOKEN_ID_BYTES : end * TOKEN_ID_BYTES
        ]


class CachedWordEncoder:
    """Produces the same token ids as the tokenizer, but caches them so that each distinct word is encoded once.

    A byte-level tokenizer never merges across the start of a space followed by a non-whitespace character, so texts
    can be split there. With other tokenizers, or if a text contains an added token, the text is encoded unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        pre_tokenizer_config = (
            json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        )
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self.cuttable = (
            self.tokenizer.normalizer is None
            and byte_level_config.items() <= pre_tokenizer_config.items()
        )
        self.added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = self.word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        bypass_cache = np.full(len(texts), not self.cuttable)
        for token in self.added_tokens:
            bypass_cache |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        encoded_by_word = iter(self._by_words(texts.filter(~bypass_cache)))
        return [
            self._ids(text.as_py()).tobytes() if bypass else next(encoded_by_word)
            for text, bypass in zip(texts, bypass_cache)
        ]

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        data, offsets = get_bytes_and_offsets(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = boundaries[
            spaces[~np.isin(data[spaces + 1], list(_WHITESPACE_LEAD_BYTES))]
        ] = True
        boundaries = np.flatnonzero(boundaries)
        if len(self.words) > _WORD_CACHE_SIZE:
            self.words = self.word_ids = self.words[:0]
        words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(id_offsets[np.searchsorted(boundaries, offsets)])
        ]

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words. Cache misses are encoded and added to the cache."""
        cache_indices = np.full(len(vocabulary) + 1, -1)
        cache_indices[pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()] = (
            np.arange(len(self.words))
        )
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        self.words = pa.concat_arrays([self.words, new_words])
        self.word_ids = pa.concat_arrays([self.word_ids, self._encoded(new_words)])
        return self.word_ids.take(cache_indices[:-1])

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode words in batches. A word with no leading space, i.e. the first of a text, must start a new batch."""
        data, offsets = get_bytes_and_offsets(words)
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        has_leading_space = (
            (data[offsets[:-1]] == ord(" "))
            & (np.diff(offsets) > 1)
            & ~np.isin(second_bytes, list(_WHITESPACE_LEAD_BYTES))
        )
        batch_offsets = offsets[
            np.append(~has_leading_space | (np.arange(len(words)) % 64 == 0), True)
        ]
        encoded_batches = [
            self._ids(data[start:end].tobytes().decode())
            for start, end in pairwise(batch_offsets)
        ]
        ids = np.concatenate([np.empty(0, "<u4"), *encoded_batches])
        boundaries = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        return to_binary_array(ids.view(np.uint8), np.diff(boundaries) * TOKEN_ID_BYTES)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )
