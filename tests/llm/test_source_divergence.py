import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quartermill.llm import source_divergence
from quartermill.llm.queries import source_divergences
from quartermill.llm.source_divergence import audit_sources, collapse_copies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def corpus(spark, rows):
    rows_with_ids = [(index % 7 or None, *row) for index, row in enumerate(rows)]
    return with_conflicting_columns(
        make_documents_df(spark, rows_with_ids, lang=pa.string(), source=pa.string())
    )


def audit_language(docs, min_documents, copies):
    doc_frequencies = Counter()
    term_counts = defaultdict(Counter)
    for source, text in docs:
        terms = Counter(re.findall(rb"[a-z\x80-\xff]+", text.encode().lower()))
        doc_frequencies.update(dict.fromkeys(terms, copies))
        term_counts[source].update(
            {term: copies * count for term, count in terms.items()}
        )
    vocab = [term for term, count in doc_frequencies.items() if count >= min_documents]

    def compute_distribution(counts):
        return {
            t: 1 + 10**9 * (counts[t] + 2) // sum(counts[u] + 2 for u in vocab)
            for t in vocab
        }

    def distance(p, q, term):
        return (p[term] - q[term]) ** 2 // (p[term] + q[term])

    baseline = compute_distribution(sum(term_counts.values(), Counter()))
    distributions = {
        source: compute_distribution(counts) for source, counts in term_counts.items()
    }
    for source, p in distributions.items():
        pairs = {
            o: sum(distance(p, distributions[o], term) for term in vocab)
            for o in distributions
            if o != source
        }
        overrepresented = (
            term
            for term in vocab
            if term_counts[source][term] and p[term] > baseline[term]
        )
        terms = {term.decode(): distance(p, baseline, term) for term in overrepresented}
        for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
            ranked = sorted((-value, item.encode()) for item, value in values.items())[
                :limit
            ]
            for rank, (negated, item) in enumerate(ranked, 1):
                yield source, part, item.decode(), -negated, rank


def brute_force(rows, min_documents=10, copies=1):
    by_lang = defaultdict(list)
    for text, lang, source in rows:
        by_lang[lang or ""].append((source or "", text or ""))
    return sorted(
        (lang, *row)
        for lang, docs in by_lang.items()
        for row in audit_language(docs, min_documents, copies)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    words = [
        *generate_text(0, 40).split(),
        "Éa",
        "éA",
        "İ",
        "\U0001f600",
        "￿",
        "a_b",
        "X1y",
    ]
    random_rows = [
        (" ".join(rng.choices(words[start:], k=rng.randrange(12))), lang, source)
        for lang in ("en", None, "")
        for start, source in ((0, "a"), (10, "b"), (25, "é"), (30, None))
        for _ in range(25)
    ]
    duplicate_rows = [("Tied terms come alike", "en", source) for source in "aabcd" * 3]
    edge_case_rows = [
        (text, lang, "odd") for text in EDGE_CASE_TEXTS for lang in ("en", "rare")
    ]
    return [
        *random_rows,
        *duplicate_rows,
        *edge_case_rows,
        (f"{generate_text(1, 100_000)} {words[-1]}", "en", "long"),
        ("Tied terms come alike", "rare", "a"),
        (None, "en", "silent"),
        *[("lone source", "de", "a")] * 10,
    ]


@pytest.mark.parametrize("min_documents", [10, 16])
def test_edge_cases_match_brute_force(
    spark, many_tasks, monkeypatch, rows, min_documents
):
    monkeypatch.setattr(source_divergence, "COUNTS_AT_ONCE", 50)
    actual_df = audit_sources(corpus(spark, rows), min_documents)
    assert sorted(actual_df.collect()) == brute_force(rows, min_documents)


def test_counts_in_the_trillions_stay_exact(spark, monkeypatch, rows):
    def collapse_and_scale_copies(texts_df):
        scaled_sources = F.transform(
            "sources", lambda entry: entry.withField("copies", entry.copies * 10**12)
        )
        return collapse_copies(texts_df).withColumn("sources", scaled_sources)

    monkeypatch.setattr(source_divergence, "collapse_copies", collapse_and_scale_copies)
    actual_df = audit_sources(corpus(spark, rows[:100]))
    assert sorted(actual_df.collect()) == brute_force(rows[:100], copies=10**12)


def test_deduplicates_texts_per_language(spark):
    texts = [*[("same", "en", "a")] * 3, ("same", "en", "b"), ("same", "de", "a")]
    deduplicated = collapse_copies(
        corpus(spark, texts).select("text", "lang", "source")
    ).collect()
    assert sorted((row.lang, sorted(row.sources)) for row in deduplicated) == [
        ("de", [("a", 1)]),
        ("en", [("a", 3), ("b", 1)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(corpus(spark, [])).collect() == []
