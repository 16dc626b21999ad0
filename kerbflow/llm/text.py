"""Text batches stored as flat byte arrays for vectorized word and line processing.

Words are delimited by ASCII whitespace and lines by line feeds. Null texts are treated as empty
strings.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kerbflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)

# Tasks process text in chunks of this size so that their arrays fit in the CPU cache.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 2**10
LINE_FEED = ord("\n")
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset of `data` as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


@dataclass(frozen=True)
class Spans:
    """Byte ranges of `data` in ascending order. The spans of text t start at index `first[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return parent_indices(self.counts())

    def values(self) -> pa.Array:
        """Return the bytes of each span."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each span. Anyone who knows `seed` can craft collisions."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) >> 3
        span_idx = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            blocks[self.starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            span_idx,
            mix64(tails + offsets.view(np.uint64) * (GOLDEN_GAMMA ^ seed)),
        )
        return mix64(hashes ^ seed)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each terminated by a line feed, with their offsets in `bounds`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        lengths = np.fromiter(map(len, values), np.int64, len(values))
        return cls(
            np.frombuffer(b"\n".join([*values, b""]), np.uint8),
            lengths_to_offsets(lengths + 1),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def decoded(self) -> list[str]:
        """Decode the texts to strings, using the replacement character for invalid UTF-8."""
        raw = self.data.tobytes()
        return [
            raw[a : b - 1].decode(errors="replace")
            for a, b in pairwise(self.bounds.tolist())
        ]

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.bounds)

    def in_words(self) -> np.ndarray:
        """Return a mask of the non-whitespace bytes."""
        return ~(self.between("\t", "\r") | (self.data == ord(" ")))

    def words(self, mask: np.ndarray | None = None) -> Spans:
        """Return the word spans, or the runs of bytes selected by `mask` if it is given."""
        mask = self.in_words() if mask is None else mask
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def lines(self) -> Spans:
        """Return the line spans, excluding line feeds. An empty text has one empty line."""
        ends = np.flatnonzero(self.data == LINE_FEED)
        starts = np.append(0, ends + 1)[:-1]
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, chunk_rows: int = CHUNK_ROWS
) -> Iterator[tuple[slice, Texts]]:
    """Split texts at row boundaries into similarly sized chunks, yielding (row slice, chunk)."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes))
        rows = slice(start, min(stop, start + chunk_rows, len(texts)))
        yield rows, Texts.of(texts[rows])
        start = rows.stop


def iter_batch_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split a task's record batches into chunks, yielding each with its `text` column as `Texts`."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            yield batch[rows], texts


def text_column(
    text: Column | str, func: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF that returns one value of SQL type `return_type` per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_text_chunks(texts)])

    return arrow_udf(apply_in_chunks, return_type)(text)


def word_count(text: Column | str) -> Column:
    """Count the words in each text."""
    return text_column(text, lambda texts: pa.array(texts.words().counts()), "bigint")
