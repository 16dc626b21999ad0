"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kerbflow.llm.arrays import (
    to_binary_array,
    release_unused_memory,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from kerbflow.llm.text import Texts, iter_text_chunks

ID_TYPE = np.dtype("<u4")
# The encoder clears its token id cache once the cached words exceed this many bytes.
_CACHE_BYTES = 2**25
# Bytes of text encoded at a time. Halving this saves memory but takes about 20% longer.
CHUNK_BYTES = 2**22
_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's  one,\ttwo\r\n\nthree\x0b4\x0c5 . "


class _Encoder:
    """Text encoder that caches token ids per distinct word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids = self._tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids
        self._by_word = (
            probe_ids
            == self._encode_words(_SPACING_PROBE.split()).flatten().to_pylist()
        )
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoded.ids, ID_TYPE), lengths)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding any cache misses."""
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        # Build the hash table on the input words, the smaller side, and probe it with cached words.
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        uncached = words.take(misses)
        decoded = [
            word.decode(errors="replace")
            for word in uncached.to_numpy(zero_copy_only=False)
        ]
        batch_starts = range(0, len(decoded), _WORDS_PER_CALL)
        encoded = [
            self._encode_words(decoded[i : i + _WORDS_PER_CALL]) for i in batch_starts
        ]
        self._words, self._ids = map(
            pa.concat_arrays, ([self._words, uncached], [self._ids, *encoded])
        )
        return cache_idx

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids_per_text = [self._encode_words([text]) for text in texts.decoded()]
            ids, lengths = unpack_list_array(pa.concat_arrays(ids_per_text))
            return ids, lengths_to_offsets(lengths)
        words = texts.words()
        dict_encoded = words.values().dictionary_encode()
        cache_idx = self._places(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        ids, lengths = unpack_list_array(self._ids.take(cache_idx))
        return ids, lengths_to_offsets(lengths)[words.first]


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    keep_cols: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id` and split into pieces of up to `max_tokens` ids.

    Returns `doc_id`, the 0-based `piece` index, its `start` token offset in the document, its
    `length`, its `ids` as little-endian uint32 values, and `keep_cols`. A null or empty text yields
    one piece containing only `eos_id`. Duplicate rows and null ids are encoded like any others. The
    tokenizer's JSON file is read on the driver and broadcast, so executors don't need the file.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse their copy of a broadcast across tasks, so cache the encoder in it.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], chunk_bytes):
                release_unused_memory()
                ids, offsets = broadcast.value["encoder"].encode(texts)
                ids = np.insert(ids, offsets[1:], eos_id)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // max_tokens)
                doc_idx, piece_idx = parent_indices(piece_counts), concat_ranges(
                    0, piece_counts
                )
                lengths = np.minimum(
                    doc_lengths[doc_idx] - piece_idx * max_tokens, max_tokens
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * max_tokens,
                        "length": lengths,
                        "ids": to_binary_array(
                            ids, ID_TYPE.itemsize * lengths_to_offsets(lengths)
                        ),
                        **{name: batch[name][rows].take(doc_idx) for name in keep_cols},
                    }
                )

    schema = StructType.fromDDL(
        "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text", *keep_cols)
    return texts.mapInArrow(
        tokenize_batches,
        StructType([*schema, *(docs.schema[name] for name in keep_cols)]),
    )
