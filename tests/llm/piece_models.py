"""Small synthetic SentencePiece models, serialized directly to protobuf without training."""

import random
import struct
from pathlib import Path

from sentencepiece import SentencePieceNormalizer

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

ALPHABET = "abfi1é"


def write_model(
    path: Path,
    model_type: int,
    byte_fallback: bool,
    normalize: bool,
    dummy_prefix: bool = True,
) -> str:
    """Write a model of random ``ALPHABET`` pieces. Its small integer scores sum exactly and tie."""
    rng = random.Random(model_type)
    words = {"".join(rng.choices(ALPHABET, k=rng.randint(1, 5))) for _ in range(400)}
    tokens = {"▁", *ALPHABET, *words, *(f"▁{word[:2]}" for word in words)}
    pieces = [("<unk>", 0, _UNKNOWN), ("<s>", 0, _CONTROL), ("</s>", 0, _CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, _BYTE) for byte in range(256) if byte_fallback]
    pieces += [(token, -rng.randint(1, 9), _NORMAL) for token in sorted(tokens)]

    vocabulary = b"".join(
        _encode_bytes_field(
            1,
            _encode_bytes_field(1, token.encode())
            + _encode_float_field(2, score)
            + _encode_varint_field(3, piece_type),
        )
        for token, score, piece_type in pieces
    )
    trainer_spec = _encode_bytes_field(
        2, _encode_varint_field(3, model_type) + _encode_varint_field(35, byte_fallback)
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc" if normalize else "identity"
    )
    whitespace_spec = _encode_bytes_field(
        3,
        _encode_varint_field(3, dummy_prefix)
        + _encode_varint_field(4, normalize)
        + _encode_varint_field(5, True),
    )
    path.write_bytes(
        vocabulary
        + trainer_spec
        + normalizer.serialized_model_proto()
        + whitespace_spec
    )
    return str(path)


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_float_field(field_number: int, value: float) -> bytes:
    return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)


def _encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
