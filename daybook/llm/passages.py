"""Split texts into passages and extract their feature vectors locally within a task."""

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

PASSAGE_BYTES = 512

# Byte classes. Two additional classes cover the remaining ASCII symbols and non-ASCII bytes.
_CLASSES = (" \t\r", "\n", ascii_lowercase, ascii_uppercase, digits, ".,;:?'\"()-")
_CLASS_COUNT = len(_CLASSES) + 2
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, chars in enumerate(_CLASSES) if chr(byte) in chars),
        len(_CLASSES) + byte // 128,
    )
    for byte in range(256)
)
_LONGEST_WORD = 16
_WORD_BUCKETS = 256
_REPETITION_MEASURES = 3
FEATURE_COUNT = (
    256 + _CLASS_COUNT**2 + _LONGEST_WORD + _WORD_BUCKETS + _REPETITION_MEASURES
)

_SPACE = re.compile(rb"\s")
_SEARCH_BYTES = 64


def passages(text: bytes) -> Iterator[bytes]:
    """Split the whole text into passages of roughly equal size, at word boundaries where possible.

    An empty text yields one empty passage.
    """
    num_passages = math.ceil(len(text) / PASSAGE_BYTES)
    start = 0
    for i in range(1, num_passages):
        end = i * len(text) // num_passages
        if space := _SPACE.search(text, end, end + _SEARCH_BYTES):
            end = space.end()
        yield text[start:end]
        start = end
    yield text[start:]


def extract_features(batch: list[bytes]) -> np.ndarray:
    """Return one row of ``FEATURE_COUNT`` features in [0, 1] for each passage.

    Features are the square roots of the relative frequencies of bytes, byte class bigrams, word
    lengths, word hash buckets, repeated words, repeated word bigrams and consecutive repeated words.
    """
    return np.sqrt(np.hstack([_byte_frequencies(batch), _word_frequencies(batch)]))


def _byte_frequencies(batch: list[bytes]) -> np.ndarray:
    data = b"".join(batch)
    sizes = np.array([len(passage) for passage in batch])
    passage_ids = np.repeat(np.arange(len(batch)), sizes)
    classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    prev_classes = np.roll(classes, 1)
    prev_classes[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return _normalized_histograms(
        sizes,
        (passage_ids, np.frombuffer(data, np.uint8), 256),
        (passage_ids, prev_classes * _CLASS_COUNT + classes, _CLASS_COUNT**2),
    )


def _word_frequencies(batch: list[bytes]) -> np.ndarray:
    tokenized = [passage.lower().split() for passage in batch]
    words = list(chain.from_iterable(tokenized))
    sizes = np.array([len(tokens) for tokens in tokenized])
    passage_ids = np.repeat(np.arange(len(batch)), sizes)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    # The upper 32 bits hold the passage id, so equal keys always belong to the same passage.
    keys = passage_ids << 32 | hashes
    bigram_keys = (keys[1:] ^ (hashes[:-1] * 31 % (1 << 32)))[
        passage_ids[1:] == passage_ids[:-1]
    ]
    duplicates = (
        arr[1:][arr[1:] == arr[:-1]]
        for arr in (np.sort(keys), np.sort(bigram_keys), keys)
    )
    return _normalized_histograms(
        sizes,
        (passage_ids, np.minimum(lengths, _LONGEST_WORD) - 1, _LONGEST_WORD),
        (passage_ids, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        *((duplicate_keys >> 32, 0, 1) for duplicate_keys in duplicates),
    )


def _normalized_histograms(
    sizes: np.ndarray, *histograms: tuple[np.ndarray, np.ndarray | int, int]
) -> np.ndarray:
    """Concatenate the histograms of each (passage ids, values, bin count) and divide by ``sizes``."""
    counts = [
        np.bincount(
            passage_ids * num_bins + values, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)
        for passage_ids, values, num_bins in histograms
    ]
    return (
        np.hstack(counts, dtype=np.float32)
        / np.maximum(sizes, 1, dtype=np.float32)[:, None]
    )
