import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from quartermill.llm import substring_dedup
from quartermill.llm.queries import substring_removals
from quartermill.llm.shuffles import materialise
from quartermill.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)


def brute_force_dedup(texts, length):
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    for doc_id, (text, doc_hashes) in enumerate(zip(texts, window_hashes)):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = True
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), list(
            zip(span_bounds[::2], span_bounds[1::2])
        ), deduplicated


def test_edge_cases_and_length_threshold_match_brute_force(spark):
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{passage[210:409]}{delimiter}" for delimiter in "<>"),
        *(
            "a" * 200,
            "b" * 201,
            "é" * 150,
            "xyz" * 1000,
            "ß" + generate_text(2, 40),
            "ğ" + generate_text(2, 40),
        ),
        f"{generate_text(3, 40)} {generate_text(4, 30_000)} {generate_text(3, 40)}",
        *[generate_text(5, 200)] * 3,
        *(generate_text(6, 40)[:150], generate_text(6, 40)[150:], generate_text(6, 40)),
    ]
    actual = sorted(remove_repeats(make_dirty_documents(spark, texts)).collect())
    assert actual == list(brute_force_dedup(texts, 200))


@pytest.mark.parametrize("length", [3, 40])
def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "MAX_VARIANTS", 2)
    rng = random.Random(length)

    def generate_noise():
        return "".join(rng.choices("uvwxyz", k=rng.randrange(30)))

    texts = [
        generate_noise() + generate_text(0, 7)[rng.randrange(15) :] + generate_noise()
        for _ in range(2 * length)
    ]
    actual = sorted(remove_repeats(documents(spark, texts), length).collect())
    assert actual == list(brute_force_dedup(texts, length))


def test_only_segments_of_skewed_anchors_are_resplit(spark, monkeypatch):
    materialised = []

    def materialise_spy(df, label):
        materialised.append((label, materialise(df, label)))
        return materialised[-1][1]

    monkeypatch.setattr(substring_dedup, "MAX_VARIANTS", 10)
    monkeypatch.setattr(substring_dedup, "materialise", materialise_spy)
    skewed_texts = [
        f"{generate_text(n, 40)} {generate_text(100, 32)} {generate_text(n + 50, 40)}"
        for n in range(20)
    ]
    paired_texts = [
        f"{generate_text(n, 40)} {generate_text(n // 2, 60)} {generate_text(n + 50, 40)}"
        for n in range(400, 410)
    ]
    actual = sorted(
        remove_repeats(documents(spark, skewed_texts + paired_texts)).collect()
    )
    assert actual == list(brute_force_dedup(skewed_texts + paired_texts, 200))

    doc_ids_per_pass = [
        {row.doc_id for row in df.collect()}
        for name, df in materialised
        if name == "segments"
    ]
    assert doc_ids_per_pass[:2] == [set(range(30)), set(range(20))]
    assert not any(
        "text" in df.columns for name, df in materialised if name != "segments"
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(texts, 200)
    ]
    assert sorted(substring_removals(spark, sample_dir).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
