import random
import re

import numpy as np
import pytest

from quartermill.llm import block_product, incidence, jaccard_join
from quartermill.llm.block_product import Block, count_overlaps
from quartermill.llm.queries import near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    make_dirty_documents,
)
from tests.support.plans import get_explain_output


def brute_force(texts):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= 80 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [
            min(roots[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), roots[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base_words = generate_text(1, 70).split()
    long_text = generate_text(2, 30_000)

    def make_variant():
        changed = rng.sample(range(len(base_words)), rng.choice([1, 1, 1, 1, 2, 3]))
        return " ".join(
            rng.choice("xyz") if i in changed else word
            for i, word in enumerate(base_words)
        )

    sliding_window_words = generate_text(3, 100).split()
    at_threshold = [
        generate_text(4, 12),
        generate_text(4, 14),
        generate_text(5, 11),
        generate_text(5, 13),
    ]
    return [
        # Most variants are connected only through the base text, which does not have the smallest ID.
        *(make_variant() for _ in range(80)),
        *[" ".join(base_words)] * 5,
        *(
            " ".join(sliding_window_words[start : start + 50])
            for start in rng.sample(range(0, 50, 4), 13)
        ),
        *at_threshold,
        *(
            "Two words",
            "two\tWORDS ",
            "words two",
            "É",
            "é",
            long_text,
            f"{long_text} more",
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 4)


def test_edges_and_components_match_brute_force(spark, texts, small_blocks):
    result_df = jaccard_join.jaccard_join(make_dirty_documents(spark, texts))
    assert sorted(result_df.collect()) == brute_force(texts)


def test_skipping_intra_cluster_edges_preserves_components(
    spark, texts, small_blocks, monkeypatch
):
    clustered_block_counts = []
    original_candidate_pairs = jaccard_join._candidate_pairs

    def spy_candidate_pairs(blocks, min_percent):
        clustered_block_counts.append(blocks.filter("crowd IS NOT NULL").count())
        return original_candidate_pairs(blocks, min_percent)

    monkeypatch.setattr(jaccard_join, "_candidate_pairs", spy_candidate_pairs)
    docs = make_dirty_documents(spark, texts)
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert clustered_block_counts[0] > 1
    assert deduped_df.columns == docs.columns
    assert set(collect_by_id(deduped_df)) == {
        root for _, _, root, _ in brute_force(texts)
    }


def test_relayed_and_direct_counts_give_same_incidence_matrix(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(incidence, "TEXT_BYTES_PER_BLOCK", 12_000)
    direct_df = incidence.incidence_rows(documents(spark, texts), 5, 80)
    monkeypatch.setattr(incidence, "MAX_DIRECT_BLOCKS", 4)
    relayed_df = incidence.incidence_rows(documents(spark, texts), 5, 80)
    assert "relay" in get_explain_output(
        relayed_df
    ) and "relay" not in get_explain_output(direct_df)
    assert collect_by_id(relayed_df) == collect_by_id(direct_df)


def test_sparse_columns_and_dense_panels_sum_to_matrix_product(monkeypatch):
    monkeypatch.setattr(block_product, "PANEL_COLUMNS", 7)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 60)) < np.linspace(0, 1, 60) for n_rows in (30, 20)
    )
    blocks = (
        Block(np.arange(len(matrix)), None, None, *np.nonzero(matrix))
        for matrix in (left, right)
    )
    np.testing.assert_array_equal(count_overlaps(*blocks), left.astype(int) @ right.T)


def test_empty_table(spark):
    assert jaccard_join.near_duplicate_groups(documents(spark, [])).collect() == []
