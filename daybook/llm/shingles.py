"""Word shingling, computed locally within a task.

Only ASCII letters are lowercased. A text with fewer words than the shingle width produces a single
shingle, and a text with no words produces none.
"""

import numpy as np
import pyarrow as pa
import xxhash

from daybook.operators.components import factorize

# An odd multiplier: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    words = _padded_words(text, width)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = hashes * _MULTIPLIER + word_hashes[offset : offset + len(hashes)]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle id) pairs for texts that contain words.

    Ids are exact rather than hashed: two shingles share an id only if their words are equal.
    """
    words = pa.concat_arrays(
        [
            pa.array([_padded_words(t, width)], pa.large_list(pa.large_binary()))
            for t in texts
        ]
    )
    text_ids = words.value_parent_indices().to_numpy()
    word_ids = factorize(words.flatten())
    starts = np.flatnonzero(
        text_ids[: len(text_ids) - width + 1] == text_ids[width - 1 :]
    )
    shingle_ids = word_ids[starts]
    for offset in range(1, width):
        shingle_ids = factorize(shingle_ids * len(text_ids) + word_ids[starts + offset])
    pairs = pa.array(text_ids[starts] * len(text_ids) + shingle_ids).unique().to_numpy()
    return np.divmod(pairs, len(text_ids))


def _padded_words(text: bytes, width: int) -> list[bytes]:
    words = text.lower().split()
    return words + [b""] * (width - len(words)) if 0 < len(words) < width else words
