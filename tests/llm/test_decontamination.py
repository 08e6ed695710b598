import random

from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm import decontamination
from quartermill.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from quartermill.llm.tiling import GAP, greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    make_documents_df,
    generate_text,
    make_dirty_documents,
)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        pairs = [*zip(pattern[pattern_pos:], text[text_pos:]), (GAP, GAP)]
        return next(n for n, (a, b) in enumerate(pairs) if a != b or a == GAP)

    while True:
        matches = (
            (-match_length(i, j), i, j)
            for i in range(len(pattern))
            for j in range(len(text))
        )
        neg_length, pattern_pos, text_pos = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, -neg_length))
        pattern[pattern_pos : pattern_pos - neg_length] = text[
            text_pos : text_pos - neg_length
        ] = [GAP] * -neg_length


def benchmark(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


tokens_strategy = st.lists(st.sampled_from([GAP, 1, 1, 1, 2, 2, -3]), max_size=24)


@settings(max_examples=300, deadline=None)
@given(tokens_strategy, tokens_strategy, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_seed_join_finds_all_pairs_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BITMAP_BITS", 256)
    rng = random.Random(3)
    items, texts = (
        [
            rng.choices([1, 2, 3, 4], [6, 3, 2, 1], k=rng.randrange(length_limit))
            for _ in range(count)
        ]
        for length_limit, count in ((20, 12), (40, 40))
    )
    expected = {
        (doc_id, item_id): tiles
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item and (tiles := brute_force_tiles(item, text, min(4, len(item))))
        if sum(tile[2] for tile in tiles) >= min(len(item), max(len(item) / 2, 8))
    }
    items, texts = (
        [" ".join(map(str, tokens)) for tokens in group] for group in (items, texts)
    )
    actual = benchmark_matches(
        documents(spark, texts), benchmark(spark, enumerate(items))
    ).collect()
    assert 10 < len(expected) == len(actual)
    assert {(row.doc_id, row.item_id): row.tiles for row in actual} == expected


def test_handles_reordered_passages_partial_matches_and_edge_cases(spark):
    a, b, c, d = (generate_text(seed, 5) for seed in range(4))
    items = [(7, f"{a} {b}. {c} {d}?"), (5, f"{a} {b} {c} {d}"), (8, None), (9, "?!")]
    texts = [
        f"{d} so {c} and {b.upper()}, then\n{a}",
        f"{generate_text(9, 100_000)} {a} {c}",
        f"{a} {c[:-7]}",
        f"{a} {a} {a} {a}",
        *EDGE_CASE_TEXTS,
        generate_text(5, 8),
    ]
    docs = make_dirty_documents(spark, texts)
    matches = benchmark_matches(
        docs, benchmark(spark, [*items, items[0], (None, texts[-1])])
    )
    rows = collect_by_id(flag_contaminated(docs, matches))
    n_clean = len(texts) - 3
    assert column(rows, "coverage") == [1, 0.5, *[0] * n_clean, 1]
    assert column(rows, "n_items") == [2, 2, *[0] * n_clean, 1]
    assert column(rows, "item_id") == [5, 5, *[None] * n_clean, None]
    clean_df = drop_contaminated(docs, matches)
    assert clean_df.columns == docs.columns
    assert sorted(collect_by_id(clean_df)) == list(range(2, len(texts) - 1))


def test_matches_short_and_unsegmented_items_but_not_common_phrases(spark):
    # The questions are synthetic test data.
    chinese = "下列哪一个城市在二十世纪初期曾经是这个国家人口最多的港口和贸易中心"
    items = [
        "Who wrote Hamlet?",
        f"{chinese}？",
        "Which of the following is a prime number?",
        "Zyx",
    ]
    expected_item_ids = {
        "She asked who wrote HAMLET, and left.": 0,
        "Who wrote this Hamlet?": None,
        f"老师问道{chinese}呢": 1,
        f"{chinese[20:]}还有{chinese[:20]}": 1,
        "下列哪一个问题最难": None,
        "Tell us which of the following days suits you": None,
        "Is a prime number odd? Which of the following?": 2,
        "Only zyx.": 3,
    }
    docs = documents(spark, expected_item_ids)
    matches = benchmark_matches(docs, benchmark(spark, enumerate(items)))
    rows = collect_by_id(flag_contaminated(docs, matches))
    assert column(rows, "item_id") == list(expected_item_ids.values())
    assert column(rows, "coverage") == [
        item_id is not None for item_id in expected_item_ids.values()
    ]


def test_empty_tables(spark):
    docs = documents(spark, [generate_text(0, 9)])
    flagged_df = flag_contaminated(docs, benchmark_matches(docs, benchmark(spark, [])))
    assert flagged_df.collect() == [(0, False, 0, None, 0.0)]
    assert benchmark_matches(
        documents(spark, []), benchmark(spark, [(1, generate_text(0, 9))])
    ).isEmpty()
