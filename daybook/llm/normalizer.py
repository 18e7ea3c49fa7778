"""SentencePiece text normalisation that tracks the source offset of every character.

A model compiles its rules into a *character map*: a double-array trie over UTF-8 whose leaves point
to replacement strings. Rules are applied from left to right, using the longest match.
"""

from typing import NamedTuple

import numpy as np

# The marker that represents a space in pieces.
SPACE_MARK = "▁"

_SPACE = ord(" ")
# Bit masks for the fields of a trie unit.
_LABEL = 1 << 31 | 0xFF
_HAS_LEAF = 1 << 8
_WIDE_OFFSET = 1 << 9
_VALUE = (1 << 31) - 1


class CharacterMap:
    """A compiled character map: the trie size, the trie units and null-terminated replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._offsets = (self._units >> 10) << ((self._units & _WIDE_OFFSET) >> 6)
        self._replacements = compiled[trie_end:]

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the rewritten text and the source offset in ``text`` of each output byte."""
        offsets = np.arange(len(text), dtype=np.int32)
        if not len(self._units):
            return text, offsets
        parts, source_offsets, pos = [], [], 0
        for start, end, value in self._longest_matches(np.frombuffer(text, np.uint8)):
            if start >= pos:
                replacement = self._replacements[
                    value : self._replacements.index(0, value)
                ]
                parts += text[pos:start], replacement
                source_offsets += offsets[pos:start], np.full(
                    len(replacement), start, np.int32
                )
                pos = end
        return b"".join([*parts, text[pos:]]), np.concatenate(
            [*source_offsets, offsets[pos:]]
        )

    def _longest_matches(self, data: np.ndarray) -> list[list[int]]:
        """Return ``(start, end, replacement offset)`` for the longest match at each position.

        The trie traversal is vectorised across all start positions.
        """
        starts = np.flatnonzero(is_utf8_start_byte(data))
        ends, values = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(active):
            labels = data[starts[active] + depth]
            nodes, depth = nodes ^ labels, depth + 1
            units = self._units[nodes]
            positions = starts[active] + depth
            nodes = nodes ^ self._offsets[nodes]
            has_child = (units & _LABEL) == labels
            is_match = has_child & ((units & _HAS_LEAF) > 0)
            ends[active[is_match]] = positions[is_match]
            values[active[is_match]] = self._units[nodes[is_match]] & _VALUE
            can_advance = has_child & (positions < len(data))
            active = active[can_advance]
            nodes = nodes[can_advance]
        return np.column_stack([starts, ends, values])[ends > 0].tolist()


class Normalizer(NamedTuple):
    """A character map combined with a model's whitespace rules."""

    character_map: CharacterMap
    adds_leading_space: bool
    removes_extra_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each character's source byte offset, plus the end offset.

        Spaces are not escaped, and space markers become spaces, since models treat both alike.
        """
        mapped, source_offsets = self.character_map.apply(text)
        data = np.frombuffer(mapped, np.uint8)
        if self.removes_extra_spaces:
            is_extra_space = data == _SPACE
            is_extra_space[1:] &= data[:-1] == _SPACE
            data = data[~is_extra_space]
            source_offsets = source_offsets[~is_extra_space]
        normalized = data.tobytes().replace(SPACE_MARK.encode(), b" ")
        source_offsets = np.append(
            source_offsets[is_utf8_start_byte(data)], np.int32(len(text))
        )
        if self.adds_leading_space and text:
            normalized = b" " + normalized
            source_offsets = np.concatenate([source_offsets[:1], source_offsets])
        if self.removes_extra_spaces:
            trimmed = normalized.rstrip(b" ")
            normalized, source_offsets = (
                trimmed,
                source_offsets[: len(source_offsets) - len(normalized) + len(trimmed)],
            )
        return normalized, source_offsets


def is_utf8_start_byte(data: np.ndarray | int) -> np.ndarray | bool:
    """Return whether each byte starts a UTF-8 character."""
    return (data & 0xC0) != 0x80
