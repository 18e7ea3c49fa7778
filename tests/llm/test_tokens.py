"""Tests for encoding, offsets and token counts against the reference tokenizer libraries."""

import hashlib
import random
from itertools import pairwise

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm import pieces, queries
from daybook.llm.batches import batch_by_bytes
from daybook.llm.piece_model import PieceModel
from daybook.llm.token_counts import count_tokens
from tests.llm.support import make_documents, random_words, load_sample_texts
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    *"ae ▁\t\r\n\0.;é𝄞漢字ﬁ①㍿Ａ\xa0\u0301\u200b",
    "  ",
    "the",
    "ing",
    "<s>",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = ["", " ", "▁", "  a  ", "a" * 500, " " * 500] + [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n)) for n in range(1, 200)
]
EDGE_CASE_ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            " ".join(random_words("very long", 100_000)),
            "漢字" * 40_000,
        ]
    ),
    *((None, None), (None, "no id"), (3, EDGE_CASE_TEXTS[3])),
]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field, with the length as a four-byte varint."""
    length = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)] + [
        len(payload) >> 21
    ]
    return bytes([field_number << 3 | 2, *length]) + payload


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(queries.piece_model_file()))


@pytest.fixture(params=["as it is", "with a character map", "without extra spaces"])
def model_bytes(request) -> bytes:
    """Return the serialized model, either unchanged or with extra normalization rules."""
    rules = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_normalizer_spec()
    # The hex bytes set add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    specs = {
        "as it is": b"",
        "with a character map": rules + bytes.fromhex("1801 2000 2801"),
        "without extra spaces": rules + bytes.fromhex("1801 2001 2801"),
    }
    return queries.piece_model_file().read_bytes() + encode_protobuf_field(
        3, specs[request.param]
    )


def assert_encoding_matches_sentencepiece(
    model_bytes: bytes, strings: list[str]
) -> None:
    processor = SentencePieceProcessor(model_proto=model_bytes)
    texts = [text.encode() for text in strings]
    encoded = pieces.encode_texts(PieceModel(model_bytes), texts, part_bytes=7)
    for text, (ids, offsets) in zip(texts, encoded, strict=True):
        expected = processor.encode(
            text, return_type="offset_mapping", return_bytes=True
        )
        assert ids.tolist() == expected["ids"]
        assert list(pairwise(offsets.tolist())) == expected["offsets"]


def test_ids_and_byte_offsets_match_sentencepiece_across_chunk_boundaries(model_bytes):
    assert_encoding_matches_sentencepiece(model_bytes, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("model_type", ["1801", "1802"], ids=["unigram", "bpe"])
def test_consecutive_unknown_characters_form_single_token_and_span(model_type):
    unk_piece = encode_protobuf_field(
        1, encode_protobuf_field(1, b"<unk>") + bytes.fromhex("1802")
    )
    vocab_pieces = b"".join(
        encode_protobuf_field(1, encode_protobuf_field(1, text.encode()))
        for text in ("▁a", "ae", "▁", "a", "e")
    )
    model_bytes = (
        unk_piece + vocab_pieces + encode_protobuf_field(2, bytes.fromhex(model_type))
    )
    assert_encoding_matches_sentencepiece(model_bytes, ["a 漢字漢字漢字 e", "𝄞𝄞e𝄞 xyz"])


def test_rejects_model_that_treats_whitespace_as_suffix():
    with pytest.raises(ValueError, match="space before a word"):
        PieceModel(
            queries.piece_model_file().read_bytes()
            + encode_protobuf_field(2, bytes.fromhex("c00101"))
        )


def test_batches_are_size_bounded_and_track_text_indices():
    batches = list(
        batch_by_bytes([[b"x" * 4000] * 25, [b""] * 400, [b"x" * 50] * 300], 20_000)
    )
    assert all(
        sum(map(len, chunks)) <= 24_000 and len(chunks) <= 80 for _, chunks in batches
    )
    assert [n for text_indices, _ in batches for n in text_indices] == [0] * 25 + [
        1
    ] * 400 + [2] * 300


def test_edge_case_round_trip_matches_sentencepiece(spark, library):
    model_file = queries.piece_model_file()
    encoded_df = pieces.encode(
        make_documents(spark, EDGE_CASE_ROWS), model_file, decoded=True
    )
    decoded_df = pieces.decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), model_file
    )
    rows = collect_rows(
        decoded_df.select("text", "ids", "offsets", "at_once", "decoded", "result")
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, offsets, decoded_inline, decoded, passthrough in rows:
        assert ids == library.encode(text or "") and passthrough == "theirs"
        assert (offsets[0], offsets[-1]) == (0, len((text or "").encode()))
        assert decoded_inline == decoded == (library.decode(ids) or "")


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunking_does_not_change_token_counts(spark, library, name):
    path = queries.piece_model_file().with_name(name)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    if path.suffix == ".json":
        reference_tokens = Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        reference_tokens = library.encode(texts)
    expected = [
        (row[0], len(tokens))
        for row, tokens in zip(EDGE_CASE_ROWS, reference_tokens, strict=True)
    ]
    counts_df = count_tokens(
        make_documents(spark, EDGE_CASE_ROWS), path, part_bytes=300
    )
    assert_same_rows(collect_rows(counts_df.select("doc_id", "n_tokens")), expected)


def test_sample_corpus_checksums_and_counts_match_sentencepiece(
    spark, sample_corpus, library
):
    round_trips, counts = [], []
    for doc_id, text in load_sample_texts(sample_corpus).items():
        ids = library.encode(text)
        n_bytes = len(text.encode())
        checksum_inputs = ",".join(map(str, ids)), library.decode(ids)
        checksums = (
            hashlib.sha256(value.encode()).hexdigest() for value in checksum_inputs
        )
        round_trips.append((doc_id, len(ids), *checksums, n_bytes))
        counts.append((doc_id, n_bytes, len(ids), len(ids) > 4096))
    assert_same_rows(
        collect_rows(queries.sentencepiece_round_trip(spark, sample_corpus)),
        round_trips,
    )
    assert_same_rows(collect_rows(queries.token_counts(spark, sample_corpus)), counts)


@pytest.mark.parametrize("operator", [pieces.encode, count_tokens])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        collect_rows(operator(make_documents(spark, []), queries.piece_model_file()))
        == []
    )
