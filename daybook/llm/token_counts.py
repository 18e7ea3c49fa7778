"""Per-document token counts, without returning the tokens themselves.

Long texts are split at boundaries where the tokenizer would split them anyway. The parts are encoded
in batches of equal byte size, so encoder memory is independent of document length, and only one
count per document is returned to Spark. Scans are already partitioned by size, so no shuffle is
needed.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from daybook.llm.batches import BatchFunction, batch_by_bytes, map_texts
from daybook.llm.piece_model import PART_BYTES, PieceModel

_SPACE_BETWEEN_LETTERS = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")
_PROBE_BYTES = 256


class _PieceCounter:
    """Token counter backed by a ``sentencepiece`` ``.model`` file."""

    batch_bytes = 4 << 20

    def __init__(self, serialized: bytes) -> None:
        self._model = PieceModel(serialized)

    def parts(self, text: bytes, part_bytes: int) -> Iterator[bytes]:
        return self._model.parts(self._model.normalizer.normalize(text)[0], part_bytes)

    def lengths(self, parts: list[bytes]) -> list[int]:
        return [len(ids) for ids in self._model.segment(parts)]


class _TokenizersCounter:
    """Token counter backed by a ``tokenizers`` ``.json`` file."""

    batch_bytes = 256 << 10

    def __init__(self, serialized: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(serialized)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def parts(self, text: bytes, part_bytes: int) -> Iterator[bytes]:
        """Split at word boundaries where doing so leaves the surrounding tokens unchanged."""
        start, search_from = 0, part_bytes
        while space := _SPACE_BETWEEN_LETTERS.search(text, search_from):
            end = space.start()
            left = text[max(end - _PROBE_BYTES, 0) : end]
            right = text[end : end + _PROBE_BYTES]
            before, after, combined = self._encode([left, right, left + right])
            if before.ids + after.ids == combined.ids:
                yield text[start:end]
                start = end
            search_from = end + part_bytes
        yield text[start:]

    def lengths(self, parts: list[bytes]) -> list[int]:
        return [len(encoding) for encoding in self._encode(parts)]

    def _encode(self, parts: list[bytes]) -> list[Encoding]:
        texts = [part.decode(errors="ignore") for part in parts]
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


_COUNTERS = {".model": _PieceCounter, ".json": _TokenizersCounter}


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add ``n_tokens`` to ``docs``: the tokenizer library's count, without added special tokens.

    Null or empty texts have zero tokens. Texts longer than ``part_bytes`` are counted in parts,
    which gives the same total. Identical texts and duplicate rows get identical counts. Other
    columns pass through unchanged, including nulls. Empty input produces empty output.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _COUNTERS:
        raise ValueError(
            f"expected a tokenizer file ending in {' or '.join(_COUNTERS)}: {path}"
        )
    counter_cls = _COUNTERS[path.suffix]
    serialized = path.read_bytes()

    def make_batch_counter() -> BatchFunction:
        counter = counter_cls(serialized)

        def count_batch(texts: list[bytes]) -> np.ndarray:
            counts = np.zeros(len(texts), np.int64)
            parts = (counter.parts(text, part_bytes) for text in texts)
            for text_indices, batch in batch_by_bytes(parts, counter.batch_bytes):
                np.add.at(counts, text_indices, counter.lengths(batch))
            return counts

        return count_batch

    counts = map_texts(docs, make_batch_counter, pa.int64(), counter_cls.batch_bytes)
    return docs.withColumn("n_tokens", counts)
