"""Vectorized operations on Arrow text batches, for use inside Spark tasks."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Word separator sets: whitespace only, or all non-alphanumeric ASCII characters.
WHITESPACE = string.whitespace.encode()
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

MEGABYTE = 1 << 20

# Fixed overhead added to each row's size, to bound the row count in slices of very short texts.
ROW_BYTES = 256


class WordBatch(NamedTuple):
    """A batch of texts split into words.

    ``data`` holds the concatenated, newline-terminated texts, and ``offsets`` their byte offsets.
    ``edges`` holds alternating start and end offsets for the words, and ``bounds`` the index of
    each text's first word.
    """

    data: bytes
    offsets: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        offsets = np.append(self.edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self.edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self.edges), 2))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> WordBatch:
    """Split texts into words on ASCII ``separators``, lowercasing A-Z if ``lower`` is set."""
    data, offsets = joined(texts, after=b"\n")
    is_word_byte = np.frombuffer(
        data.translate(bytes(c not in separators for c in range(256))), bool
    )
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    bounds = np.searchsorted(edges[::2], offsets)
    return WordBatch(data.lower() if lower else data, offsets, edges, bounds)


def joined(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each wrapped in ``before`` and ``after``; return the bytes and offsets."""
    parts = [
        before + text + after for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return b"".join(parts), sizes_to_offsets([len(part) for part in parts])


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending with the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values) -> pa.Array:
    """Build an Arrow list array with one list of ``values`` per pair of adjacent ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``target_size`` only by their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_texts(texts: pa.Array, target_bytes: int = MEGABYTE) -> Iterator[slice]:
    """Group whole texts into slices of about ``target_bytes`` to bound a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, target_bytes)


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = MEGABYTE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to slices of non-null texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[row_slice])
                for row_slice in slice_texts(texts, target_bytes)
            ]
        )

    # Mark as nondeterministic so Spark does not duplicate the call in every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()
