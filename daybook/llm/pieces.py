"""SentencePiece encoding and decoding, with each piece's offset in the original text.

Normalisation records the source offset of each character (``daybook.llm.normalizer``), and that
alignment maps pieces back to the source. Spans found in a text, such as personal data, can then be
masked in its tokens. The model file is read on the driver and shipped in the task closure.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col

from daybook.llm.batches import BatchFunction, batch_by_bytes, map_texts
from daybook.llm.expressions import pack_row, unpack_row
from daybook.llm.piece_model import PART_BYTES, PieceModel

# Larger batches have a higher proportion of duplicate words, which are encoded only once.
BATCH_BYTES = 2 << 20

_ENCODED = {"ids": pa.list_(pa.int32()), "offsets": pa.list_(pa.int32())}


def encode(docs: DataFrame, model_file: str | Path, decoded: bool = False) -> DataFrame:
    """Add the SentencePiece token ``ids``, without BOS or EOS, and their ``offsets`` to ``docs``.

    Piece k covers the UTF-8 bytes of the text from ``offsets[k]`` to ``offsets[k + 1]``. When one
    character maps to several pieces, the last covers it and the others have empty spans. If
    ``decoded`` is true, the ids are also decoded into a ``decoded`` column in the same pass.

    Null or empty texts have no ids. Long texts are encoded in parts, which does not change their
    ids. Identical texts and duplicate rows get identical results. Other columns pass through
    unchanged, including nulls, and empty input gives empty output.
    """
    model_proto = Path(model_file).read_bytes()
    fields = _ENCODED | ({"decoded": pa.string()} if decoded else {})

    def make_encoder() -> BatchFunction:
        model = PieceModel(model_proto)
        return lambda texts: [
            (ids, offsets, model.decode(ids)) if decoded else (ids, offsets)
            for ids, offsets in encode_texts(model, texts)
        ]

    packed_df = pack_row(
        docs, result=map_texts(docs, make_encoder, pa.struct(fields), BATCH_BYTES)
    )
    return unpack_row(packed_df, **{name: col("result")[name] for name in fields})


def decode(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, skipping null ids and treating null arrays as empty."""
    model_proto = Path(model_file).read_bytes()

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_proto)
        for batch in batches:
            yield pa.array(
                (model.decode(ids.values.to_numpy()) for ids in batch), pa.string()
            )

    ids = coalesce(array_compact("ids"), array())
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(ids))


def encode_texts(
    model: PieceModel, texts: list[bytes], part_bytes: int = PART_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token ids and offsets of each UTF-8 text."""
    alignments = [model.normalizer.normalize(text) for text in texts]
    parts = (model.parts(normalized, part_bytes) for normalized, _ in alignments)
    ids_by_text = [[] for _ in texts]
    for text_indices, batch in batch_by_bytes(parts, BATCH_BYTES):
        for text_index, ids in zip(text_indices, model.segment(batch), strict=True):
            ids_by_text[text_index].append(ids)
    for encoded_parts, (normalized, source_offsets) in zip(
        ids_by_text, alignments, strict=True
    ):
        ids = np.concatenate(encoded_parts)
        yield ids, model.offsets(ids, normalized, source_offsets)
