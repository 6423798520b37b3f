"""SentencePiece encoding and decoding as column functions, using the model's token ids.

Each task splits a few megabytes of text into words, concatenates the uncached ones and segments
them in one pass using a suffix array. There is no shuffle, and only the model is sent to the tasks.
"""

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from pyspark.sql.types import StructType

from orderloom.llm.batches import (
    MEGABYTE,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    make_text_udf,
    slice_texts,
)
from orderloom.llm.corpus import sanitize_text
from orderloom.llm.piece_lattice import segment
from orderloom.llm.piece_model import SPACE_MARKER, PieceModel

MODEL_FILE = "piece_bpe_32k.model"

_BATCH_BYTES = 2 * MEGABYTE
_LATTICE_BYTES = MEGABYTE // 4
_WORD_CACHE_BYTES = 2 * MEGABYTE
_DECODE_BATCH_SIZE = 200_000
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


@cache
def load_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, defaulting to ``MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text as token ids. Null and empty texts yield no ids, and ``<s>`` is literal text.

    Unigram scores are summed per word in double precision, so a word's ids do not depend on its
    position. A single-precision sum over the whole text may break near ties differently.
    """
    return make_text_udf(_Encoder(model), "array<int>", _BATCH_BYTES)(
        sanitize_text(text)
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text.

    A null array decodes to an empty string, and control ids are skipped. Null or out-of-range ids
    decode to the unknown piece, and each invalid UTF-8 byte to U+FFFD.
    """
    decode_udf = arrow_udf(lambda id_lists: _decode_all(id_lists, model), "string")
    return decode_udf(coalesce(token_ids, array()))


def tokenize(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trip`` flag for each row.

    With byte fallback and no normalization, every text round-trips unless it contains the model's
    space marker, which decodes to a space. Null and empty texts have no ids, duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(model)
        for batch in batches:
            for row_slice in slice_texts(batch["text"], _BATCH_BYTES):
                doc_ids, texts = batch[row_slice].columns
                token_ids = encoder(texts)
                n_tokens = pc.list_value_length(token_ids).cast(pa.int64())
                round_trip = pc.equal(_decode_all(token_ids, model), texts)
                yield pa.record_batch(
                    [doc_ids, token_ids, n_tokens, round_trip], schema.names
                )

    token_schema = StructType.fromDDL(
        "token_ids array<int>, n_tokens long, round_trip boolean"
    )
    schema = StructType([docs.schema["doc_id"], *token_schema])
    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


class _Encoder:
    """Batch text encoder that caches token ids for the first few megabytes of distinct words."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._words = pa.array([], pa.large_string())
        self._token_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, bounds = _words(_normalize_texts(texts, self._model))
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[len(self._words) :]
        indices = dict_array.indices[len(self._words) :]
        chunks = slice_by_size(pc.binary_length(new_words).to_numpy(), _LATTICE_BYTES)
        encoded = (_encode_words(new_words[chunk], self._model) for chunk in chunks)
        token_ids = pa.concat_arrays([self._token_ids, *encoded])
        n_cached = np.searchsorted(
            np.cumsum(pc.binary_length(dict_array.dictionary)), _WORD_CACHE_BYTES
        )
        self._words, self._token_ids = (
            dict_array.dictionary[:n_cached],
            token_ids[:n_cached],
        )
        tokens = token_ids.take(indices)
        return to_list_array(tokens.offsets.to_numpy()[bounds], tokens.values)


def _normalize_texts(texts: pa.Array, model: PieceModel) -> list[bytes]:
    """Normalize texts for the model, with plain spaces and a leading space on non-empty texts."""
    if model.normalizer is not None:
        texts = pa.array(
            map(model.normalizer.normalize, texts.to_pylist()), pa.string()
        )
    normalized = (
        pc.replace_substring(texts, SPACE_MARKER, " ").cast(pa.binary()).to_pylist()
    )
    return (
        [text and b" " + text for text in normalized]
        if model.normalizer is None
        else normalized
    )


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading spaces, and the index of each text's first word.

    No piece crosses a word boundary.
    """
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    is_space = np.frombuffer(data + b" ", np.uint8) == ord(" ")
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
    return words, np.searchsorted(starts, offsets)


def _encode_words(words: pa.Array, model: PieceModel) -> pa.Array:
    """Return each word's token ids. Words are joined with an out-of-alphabet separator after each."""
    text = pc.binary_join(
        to_list_array([0, len(words)], words.cast(pa.string())), "\0"
    )[0].as_py()
    code_points = np.frombuffer(f"{text}\0".encode("utf-32-le"), "<u4")
    separator_positions = np.cumsum(pc.utf8_length(words).to_numpy() + 1) - 1
    char_ids = model.letters[code_points]
    char_ids[separator_positions] = 0
    ends, pieces = segment(char_ids, model)

    # Drop separators. Unknown characters use byte fallback, or else one unknown piece per run.
    word_ends = np.searchsorted(ends, separator_positions + 1)
    is_unknown = pieces == model.unknown
    sizes = (~is_unknown).astype(np.int64)
    is_unknown[word_ends] = False
    if model.has_byte_fallback:
        unknown_chars = code_points[ends[is_unknown] - 1]
        sizes[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        token_ids = np.repeat(pieces, sizes)
        unknown_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        token_ids[token_ids == model.unknown] = model.byte_ids[unknown_bytes]
    else:
        sizes[is_unknown & ~np.roll(is_unknown, 1)] = 1
        token_ids = np.repeat(pieces, sizes)
    return to_list_array(np.append(0, np.cumsum(sizes)[word_ends]), token_ids)


def _decode_all(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    chunks = slice_by_size(
        pc.list_value_length(id_lists).to_numpy(), _DECODE_BATCH_SIZE
    )
    return pa.concat_arrays([_decode(id_lists[chunk], model) for chunk in chunks])


def _decode(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    token_ids = id_lists.flatten().fill_null(model.unknown).to_numpy()
    token_ids = np.where(
        (token_ids < 0) | (token_ids >= model.size), model.unknown, token_ids
    )
    is_control = model.is_control[token_ids]
    # A control id ends a UTF-8 sequence, so map a continuation byte after it to the invalid 0xFF.
    after_control = np.flatnonzero(is_control[:-1]) + 1
    token_ids[
        after_control[np.isin(token_ids[after_control], model.byte_ids[0x80:0xC0])]
    ] = model.byte_ids[-1]
    non_control = np.flatnonzero(~is_control)
    bounds = np.searchsorted(
        non_control, sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
    )
    token_ids = token_ids[non_control]
    token_ids[bounds[:-1][np.diff(bounds) > 0]] += model.size
    texts = pc.binary_join(
        to_list_array(bounds, model.surfaces.take(token_ids)), pa.scalar(b"")
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
        )
