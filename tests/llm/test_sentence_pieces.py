"""Tests that the priority-queue tokenizer encodes and decodes whole texts the same way as sentencepiece."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    with_conflicting_columns,
)
from ticklake.llm import jobs
from ticklake.llm.sentence_pieces import (
    TokenizerMismatchError,
    Tokenizer,
    decode,
    encode,
)

# Repeated characters produce tied merge scores; the other strings resemble special tokens.
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\N{LOWER ONE EIGHTH BLOCK}",
    "a",
    "aa",
    "=",
    "-",
    "*",
    "\n",
    ";\r",
    "the",
    "<s>",
    "<0x41>",
    "漢",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=40).map(
    "".join
)
TOKEN_IDS = st.lists(
    st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=12
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=jobs.get_tokenizer_model_path())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(jobs.get_tokenizer_model_path())


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(tokenizer, library, texts):
    expected = [library.encode(text) for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.binary())).to_pylist() == expected
    assert [tokenizer.merge(library.normalize(text)) for text in texts] == expected


@settings(max_examples=500, deadline=None)
@given(lists=st.lists(TOKEN_IDS, min_size=1, max_size=5))
def test_decode_matches_sentencepiece(tokenizer, library, lists):
    decoded = tokenizer.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in lists]


def test_encode_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(Tokenizer, "merge", lambda self, segment: [0])
    with pytest.raises(TokenizerMismatchError):
        Tokenizer.load(jobs.get_tokenizer_model_path()).encode(
            pa.array([b"", b"some words"])
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_report_digests_match_sentencepiece(spark, request, library, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in to_sorted_tuples(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text or "")
        hash_inputs = [",".join(map(str, ids)), library.decode(ids)]
        expected.append(
            (
                doc_id,
                len(ids),
                *[sha256(value.encode()).hexdigest() for value in hash_inputs],
            )
        )
    assert_rows_equal(jobs.token_round_trip(spark, data_dir), expected)


def test_round_trip_restores_text_and_preserves_conflicting_columns(odd_documents):
    encoded_df = encode(
        with_conflicting_columns(odd_documents, "token_ids", "decoded"),
        jobs.get_tokenizer_model_path(),
    )
    rows = assert_conflicting_columns_preserved(
        decode(encoded_df, jobs.get_tokenizer_model_path())
    )
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row["decoded"] == (row["text"] or "").replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for row in rows
    )


def test_decode_handles_null_and_unknown_ids(spark, library):
    unknown_text = library.decode([library.unk_id()])
    cases = [
        (None, ""),
        ([None, *library.encode("word")], "word"),
        ([-1], unknown_text),
        ([10**6], unknown_text),
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids, _ in cases], "token_ids array<int>"
    )
    assert_rows_equal(decode(tokens_df, jobs.get_tokenizer_model_path()), cases)


def test_encode_replaces_invalid_utf8(spark, library):
    # Deliberately corrupted for the test.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert encode(
        invalid_utf8_df, jobs.get_tokenizer_model_path()
    ).first().token_ids == library.encode("a\N{REPLACEMENT CHARACTER}b")
