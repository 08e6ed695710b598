import hashlib
from itertools import accumulate, batched

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quartermill.llm.byte_bpe import (
    DEFAULT_RANKS,
    decode,
    encode,
    merge_chunk_boundaries,
)
from quartermill.llm.pre_tokens import PRE_TOKEN_PATTERN, build_pre_tokeniser
from quartermill.llm.queries import token_round_trip
from quartermill.llm.vocabulary import read_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    generate_text,
    make_dirty_documents,
)


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(DEFAULT_RANKS)
    return tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def split():
    return build_pre_tokeniser()


def piece_lengths(text):
    return [len(piece) for piece in regex.findall(PRE_TOKEN_PATTERN, text)]


run_strategy = st.tuples(
    st.sampled_from([*"als'1. \n", "'ll", "'s", "'re"]),
    st.sampled_from([1, 1, 2, 9, 30]),
)


@settings(max_examples=2000, deadline=None)
@given(st.lists(run_strategy, min_size=1, max_size=20), st.integers(7, 12))
@example([("'ll", 2), ("a", 2)], 7)
def test_merged_chunk_boundaries_match_unchunked_text(runs, chunk_size):
    text = "".join(fragment * count for fragment, count in runs)
    chunks = (
        (start, np.array(piece_lengths(text[start : start + chunk_size + 7])))
        for start in range(0, len(text), chunk_size)
    )
    assert merge_chunk_boundaries(chunks, len(text)).tolist() == list(
        accumulate(piece_lengths(text), initial=0)
    )


@pytest.mark.parametrize("sizes", [{}, {"chunk_chars": 11, "overlap_chars": 7}])
def test_edge_cases_match_tiktoken_and_round_trip(spark, library, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 70_000,
        " " * 300 + "😀" * 9000,
        generate_text(0, 12_000),
        "last",
    ]
    encoded = encode(make_dirty_documents(spark, texts), **sizes)
    rows = collect_by_id(encoded.withColumn("decoded", decode("ids")))
    assert column(rows, "ids") == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert column(rows, "decoded") == [(text or "").encode() for text in texts]


@settings(max_examples=1000, deadline=None)
@given(st.text("als'1²٣.-]^\\é語😀𝒜𝟘 \t\n\x1c\x85\xa0\u2028\0"))
def test_pre_tokeniser_matches_reference_pattern(split, text):
    assert split(text) == regex.findall(PRE_TOKEN_PATTERN, text)


def test_character_classification_matches_tiktoken(spark, library):
    # The contraction is a single token only if the preceding character is not classed as a symbol.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, 0x110000, 97),
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in batch)
        for batch in batched(code_points, 20_000)
    ]
    rows = collect_by_id(encode(documents(spark, texts)))
    assert column(rows, "ids") == [library.encode_ordinary(text) for text in texts]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, library):
    lead_id = library.encode_single_token(b"\xc3")
    sequences = [
        [lead_id],
        [],
        None,
        [lead_id, None],
        [-1],
        [50_256],
        [lead_id, 10**6],
        [lead_id, lead_id],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in sequences], "ids array<int>"
    ).coalesce(1)
    decoded = [row[0] for row in df.select(decode("ids")).collect()]
    assert decoded == [b"\xc3", b"", None, None, None, None, None, b"\xc3\xc3"]


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(row["text"]))
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
        for ids in [library.encode_ordinary(row["text"])]
    ]
    assert sorted(token_round_trip(spark, sample_dir).collect()) == sorted(expected)


def test_encode_handles_empty_input_and_rejects_small_overlap(spark):
    assert encode(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="overlap"):
        encode(documents(spark, []), overlap_chars=3)
