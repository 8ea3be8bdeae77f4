"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import byte_bpe, prefix_encoder
from meterlake.llm.prefix_encoder import NO_TOKEN, SPLIT_PATTERN, PrefixEncoder
from meterlake.llm.queries import token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_documents_df,
    prose,
    collect_records,
    read_sample_rows,
    table,
    with_clashing_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text("ab'sre 1.\n\u00a0é数", max_size=25)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def expected(ranks):
    return make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=30),
)
def test_matches_tiktoken_with_unordered_and_unreachable_ranks(tokens, text):
    vocab = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    custom_ranks = {token: rank for rank, token in enumerate(vocab)}
    assert list(PrefixEncoder(custom_ranks).encode(text)) == make_reference_encoder(
        custom_ranks
    )(text)


def test_splitting_and_encoding_match_tiktoken_across_unicode(encoder, expected):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert bool(list(encoder.encode(text)) == expected(text))


def test_prefix_table_encodes_every_prefix_and_supports_appends_and_edits(
    encoder, expected
):
    data = b"internationalisationofthereadings" * 3
    prefix_table = [NO_TOKEN]
    for end in range(1, len(data) + 1):
        assert encoder.read_back(encoder.extend(prefix_table, data[:end])) == expected(
            data[:end].decode()
        )
    edited = data[:70] + b"meter"
    assert encoder.read_back(encoder.extend(prefix_table[:71], edited)) == expected(
        edited.decode()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    head=EDGE_CASE_TEXT_STRATEGY,
    old=EDGE_CASE_TEXT_STRATEGY,
    new=EDGE_CASE_TEXT_STRATEGY,
    tail=EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_edit_matches_full_reencoding(
    encoder, expected, head, old, new, tail
):
    text = head + old + tail
    edited_ids = encoder.edit(text, expected(text), len(head), len(head + old), new)
    assert edited_ids == expected(head + new + tail)


def test_encoding_is_unchanged_when_caches_are_full(ranks, expected, monkeypatch):
    monkeypatch.setattr(prefix_encoder, "_MEMO_ENTRIES", 3)
    assert list(PrefixEncoder(ranks).encode(prose(1))) == expected(prose(1))


def test_edge_case_and_long_texts_round_trip(spark, ranks, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        *["<|endoftext|> it's"] * 2,
        "a" * 30_000,
        prose(1, 200_000),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    rows = collect_records(
        byte_bpe.decode_tokens(byte_bpe.encode_texts(docs_df, ranks), ranks), "doc_id"
    )
    assert [row["token_ids"] for row in rows] == [
        expected(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert rows == collect_records(byte_bpe.encode_and_decode(docs_df, ranks), "doc_id")
    assert_clashing_columns_preserved(rows)
    assert (
        collect_records(byte_bpe.encode_and_decode(make_documents_df(spark, []), ranks))
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_ids_df = table(
        spark, enumerate([None, [None], [-1], [10**9]]), "n int, token_ids array<int>"
    )
    rows = collect_records(byte_bpe.decode_tokens(token_ids_df, ranks), "n")
    assert [row["decoded"] for row in rows] == [b"", None, None, None]


def test_edit_encoded_texts_updates_text_and_token_ids(spark, ranks, expected):
    edits = {
        ("the old meter ran", 4, 7, "néw"): "the néw meter ran",
        ("inter", None, None, "national"): "international",
        ("cut here", 3, 99, None): "cut",
        (None, -5, 2, "fresh"): "fresh",
    }
    docs_df = table(
        spark, edits, "text string, edit_start int, edit_end int, replacement string"
    )
    rows = collect_records(
        byte_bpe.edit_encoded_texts(byte_bpe.encode_texts(docs_df, ranks), ranks)
    )
    assert {row["text"]: row["token_ids"] for row in rows} == {
        text: expected(text) for text in edits.values()
    }


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.read_ranks(str(tmp_path / "ranks"))


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, expected):
    actual = {row.doc_id: row[1:] for row in token_digests(spark, sample_dir).collect()}
    for doc in read_sample_rows(sample_dir, "documents"):
        token_ids = expected(doc["text"])
        hash_inputs = (",".join(map(str, token_ids)), doc["text"])
        digests = [sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert actual[doc["doc_id"]] == (len(token_ids), *digests)
