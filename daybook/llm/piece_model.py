"""A SentencePiece model wrapper that provides normalisation, safe splitting and piece offsets.

The ``sentencepiece`` library is used only to segment already normalised text and to decode.
"""

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from daybook.llm.normalizer import (
    SPACE_MARK,
    CharacterMap,
    Normalizer,
    is_utf8_start_byte,
)

PART_BYTES = 64 << 10

# Protobuf field numbers in a model file, followed by the enum values of two piece types.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_USER_DEFINED, _BYTE = 4, 6
# A normaliser spec with no character map, dummy prefix or space removal. When appended to a
# serialized model, it overrides the model's own settings.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")

_WORD_WITH_SPACES = re.compile(rb" *+[^ ]++| ++")


class PieceModel:
    """A SentencePiece model loaded from the bytes of a ``.model`` file."""

    def __init__(self, model_proto: bytes) -> None:
        fields = list(_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECE]
        character_map = CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""))
        user_symbols = (
            p[_PIECE_TEXT] for p in pieces if p.get(_PIECE_TYPE) == _USER_DEFINED
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if any(character_map.apply(symbol)[0] != symbol for symbol in user_symbols):
            raise ValueError(
                "user-defined symbols that normalisation changes are not supported"
            )

        self.normalizer = Normalizer(
            character_map,
            adds_leading_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            removes_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )
        self._decoder = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )

        vocab = [
            piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ]
        byte_flags = [piece.get(_PIECE_TYPE) == _BYTE for piece in pieces]
        # Number of characters that start in each piece. Byte pieces have the form <0xE2>.
        self._characters = np.array(
            [
                is_utf8_start_byte(int(text[1:-1], 16)) if is_byte else len(text)
                for text, is_byte in zip(vocab, byte_flags, strict=True)
            ],
            np.int32,
        )
        self._joined = set(chain.from_iterable(map(pairwise, vocab)))
        self._known = None if any(byte_flags) else set(vocab)
        self._splits_at_words = all(
            left == " " for left, right in self._joined if right == " "
        )

    def parts(self, normalized: bytes, part_bytes: int = PART_BYTES) -> Iterator[bytes]:
        """Split normalised text into parts of about ``part_bytes`` without changing its encoding.

        It is safe to split between two characters that are not adjacent in any piece, unless both
        are unknown and would merge into one piece. A run with no safe split point is left intact.
        """
        if len(normalized) <= part_bytes:
            yield normalized
            return
        text, start = normalized.decode(), 0
        end = step = max(part_bytes * len(text) // len(normalized), 1)
        while end < len(text):
            pair = text[end - 1], text[end]
            if pair in self._joined or (self._known and self._known.isdisjoint(pair)):
                end += 1
            else:
                yield text[start:end].encode()
                start, end = end, end + step
        yield text[start:].encode()

    def segment(self, parts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each normalised part, encoding each distinct word once per batch."""
        word_lists = (
            _WORD_WITH_SPACES.findall(p) if self._splits_at_words else [p]
            for p in parts
        )
        words = pa.concat_arrays(
            [pa.array([word_list], pa.list_(pa.binary())) for word_list in word_lists]
        )
        distinct = words.flatten().dictionary_encode()
        encoded = self._segmenter.encode(distinct.dictionary.to_pylist(), num_threads=1)
        ids = pa.array(encoded, pa.list_(pa.int32())).take(distinct.indices)
        return np.split(
            ids.flatten().to_numpy(), ids.offsets.take(words.offsets).to_numpy()[1:-1]
        )

    def offsets(
        self, ids: np.ndarray, normalized: bytes, source_offsets: np.ndarray
    ) -> np.ndarray:
        """Map pieces to source byte offsets, where piece k spans from entry k to entry k + 1."""
        char_counts = self._characters[ids]
        if (is_unknown := ids == self._segmenter.unk_id()).any():
            surface_forms = self._segmenter.encode(normalized.decode(), out_type=str)
            char_counts[is_unknown] = [
                len(surface_forms[i]) for i in np.flatnonzero(is_unknown)
            ]
        # A piece with a character count of zero continues the previous piece's character.
        return np.concatenate(
            [
                source_offsets[np.cumsum(char_counts) - np.maximum(char_counts, 1)],
                source_offsets[-1:],
            ]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text with the ``sentencepiece`` library."""
        return self._decoder.decode(ids.tolist()) if len(ids) else ""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
