import hashlib
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm import chunk_summaries
from quartermill.llm.chunk_summaries import SummaryCache, TokenIndex
from quartermill.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from quartermill.llm.queries import fill_in_middle_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import get_explain_output

TOKEN_PATTERN = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def brute_force(doc_id, text):
    text = text or ""
    tokens = TOKEN_PATTERN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if doc_id is None or not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text, text
    first, second = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (tokens[:first], tokens[first:second], tokens[second:])
    )
    form = "spm" if draws[3] % 100 < 80 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return (
        doc_id,
        len(tokens),
        form,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab é\n日😀\x85", max_size=40), max_size=5), st.integers(1, 9))
def test_token_offsets_are_independent_of_chunk_boundaries(texts, max_chunk_bytes):
    sizes = {
        "MIN_CHUNK_BYTES": 1,
        "MEAN_CHUNK_BYTES": 4,
        "MAX_CHUNK_BYTES": max_chunk_bytes,
    }
    with patch.multiple(chunk_summaries, **sizes):
        index = TokenIndex(pa.array(texts, pa.string()), SummaryCache())
    tokenized = [TOKEN_PATTERN.findall(text) for text in texts]
    assert index.n_tokens.tolist() == [len(tokens) for tokens in tokenized]
    for count in range(index.n_tokens.max(initial=0) + 1):
        offsets = index.chars_in(np.minimum(count, index.n_tokens))
        assert offsets.tolist() == [
            len("".join(tokens[:count])) for tokens in tokenized
        ]


def test_shared_passage_hits_cache_at_any_offset():
    passage = generate_text(0, 5000)
    cache = SummaryCache()
    for seed in range(1, 11):
        TokenIndex(pa.array([f"{generate_text(seed, seed)}{passage}"]), cache)
    assert cache.n_summarised < 0.12 * cache.n_chunks


def test_full_cache_evicts_least_recently_used_chunks():
    cache = SummaryCache(max_bytes=600)
    miss_counts = []
    for chunk in (b"a b", b"c d", b"a b", b"e f", b"a b", b"c d"):
        assert cache.summaries(pa.array([chunk])).tolist() == [[3, 1, 0, 0]]
        miss_counts.append(cache.n_summarised)
    assert miss_counts == [1, 2, 2, 3, 3, 4]


def test_edge_cases_match_brute_force_and_round_trip(spark):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a <S> b",
        "<M>",
        "a <P b> <S M> <",
        "a" * 9000,
        " " * 9000,
        "a b " * 900,
    ]
    rows = [
        *enumerate(edge_cases * 12, -20),
        *((doc_id, generate_text(0, 100_000)) for doc_id in range(1000, 1004)),
    ]
    rows += [(None, "no id at all"), rows[5], (2**63 - 1, "the last id")]
    result_df = fill_in_middle(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).withColumn("back", restore_text())
    assert result_df.collect() == [brute_force(*row) for row in rows]
    assert "Exchange" not in get_explain_output(result_df)


def test_custom_rates_seed_and_sentinels(spark):
    texts = [generate_text(seed, 30) for seed in range(40)]
    sentinels = Sentinels("[pre]", "[suf]", "«mid»")
    result_df = fill_in_middle(
        documents(spark, texts), 100, 0, seed=1, markers=sentinels
    )
    rows = result_df.withColumn("back", restore_text(markers=sentinels)).collect()
    assert [row.back for row in rows] == texts
    assert all(row.form == "psm" and row.output.startswith("[pre]") for row in rows)


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("ab", "bc", "<M>"), ("||", "<", ">")]
)
def test_rejects_overlapping_sentinels(markers):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*markers)


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
