import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quartermill.llm import quality_rules
from quartermill.llm.quality_rules import QualityRules, clean_lines
from quartermill.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    make_documents_df,
    generate_text,
)
from tests.support.plans import get_explain_output

GOOD_TEXT = generate_text(0, 60) + "."
RULE_VIOLATIONS = {
    "a heading without an end": "punctuation",
    "Buy!! now!! and win$$$ big.": "punctuation",
    "THIS LINE IS ALL CAPITALS.": "punctuation",
    "Home | News | Sport | About.": "navigation",
    "Back to top.": "navigation",
    "This site uses cookies.": "boilerplate",
    "All rights reserved.": "boilerplate",
}


def is_prose(line):
    words = re.findall(r"[^ \t-\r]+", line)

    def word_ratio(predicate):
        return sum(bool(predicate(word)) for word in words) / len(words)

    def is_notice(pattern):
        return len(words) <= 30 * len(
            re.findall(pattern, line, re.IGNORECASE | re.ASCII)
        )

    return not words or not (
        not re.search(quality_rules.SENTENCE_END, line, re.ASCII)
        or word_ratio(re.compile(quality_rules.REPEATED_PUNCTUATION).search) > 0.3
        or (len(words) > 3 and word_ratio(str.isupper) > 0.8)
        or word_ratio(quality_rules.MENU_SEPARATORS.count) > 0.2
        or is_notice(quality_rules.NAVIGATION)
        or is_notice(quality_rules.BOILERPLATE)
    )


def brute_force(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = text.split("\n")
    duplicate_flags = [
        bool(line.strip(" \t\v\f\r")) and line in lines[:n]
        for n, line in enumerate(lines)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    removed_text = "".join(
        line
        for line, is_duplicate in zip(lines, duplicate_flags)
        if is_duplicate or not is_prose(line)
    )
    removed_ratio = len(re.findall(r"[^ \t-\r]", removed_text)) / max(
        len("".join(words)), 1
    )
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(duplicate_flags),
        "n_repeat_words": len(repeated_positions),
        "base_failed": base_failed,
        "kept": not base_failed and removed_ratio <= 0.3,
        "lost_share": removed_ratio,
    }


def test_quality_verdicts_match_brute_force(spark, sample_dir, tmp_path):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        *(f"{line}\n{GOOD_TEXT}\n{line}" for line in RULE_VIOLATIONS),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_by_id(quality_verdicts(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id] == rows[doc_id] | brute_force(text or "")


def test_each_rule_removes_only_violating_lines(spark):
    cleaned_df = clean_lines(
        documents(spark, [f"{line}\n\n{GOOD_TEXT}" for line in RULE_VIOLATIONS])
    )
    assert "Exchange" not in get_explain_output(cleaned_df)
    for row, rule in zip(
        sorted(cleaned_df.collect()), RULE_VIOLATIONS.values(), strict=True
    ):
        violated_rules = [
            name for name in set(RULE_VIOLATIONS.values()) if row[f"n_{name}_lines"]
        ]
        assert (violated_rules, row.clean_text, row.kept) == (
            [rule],
            f"\n{GOOD_TEXT}",
            True,
        )


def test_long_lines_are_filtered_by_boilerplate_phrase_density(spark):
    # The notices are synthetic test data.
    banner = (
        "This website uses cookies to remember your settings, to count visits and to show you "
        "offers that suit you, and by staying on this page you agree to our cookie policy and "
        "confirm that you have read our privacy policy."
    )
    notices = {
        banner: True,
        f"Copyright 2020 {generate_text(1, 55)}, all rights reserved.": True,
        f"Copyright 2020 {generate_text(1, 56)}, all rights reserved.": False,
        " ".join([banner] * 50): True,
        f"The mill was powered by water {generate_text(2, 40)}.": False,
    }
    rows = collect_by_id(
        clean_lines(documents(spark, [f"{line}\n{GOOD_TEXT}" for line in notices]))
    )
    expected = list(notices.values())
    assert column(rows, "n_boilerplate_lines") == expected
    assert [text == GOOD_TEXT for text in column(rows, "clean_text")] == expected
    assert [ratio > 0 for ratio in column(rows, "lost_share")] == expected


def test_threshold_boundaries(spark):
    texts = [
        generate_text(1, 49) + ".",
        generate_text(1, 50) + ".",
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}",
        f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}",
    ]
    rows = collect_by_id(clean_lines(documents(spark, texts)))
    assert column(rows, "n_repeat_words") == [0, 0, 30, 30]
    assert column(rows, "base_failed") == [True, False, False, True]

    docs_with_bad_lines = documents(spark, ["abcdef.\nabc", "abcdef.\nabcd"])
    rows = collect_by_id(clean_lines(docs_with_bad_lines, QualityRules(min_words=1)))
    assert column(rows, "lost_share") == pytest.approx([0.3, 4 / 11])
    assert column(rows, "kept") == [True, False]


def test_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Same <b>.\n \nSame <b>.\n \nSame <b>. ",
        "la " * 500_000,
    ]
    rows = collect_by_id(clean_lines(documents(spark, texts)))
    assert column(rows, "n_words") == [0, 0, 0, 1, 3, 7, 7, 6, 500_000]
    assert column(rows, "n_dup_lines")[-2:] == [1, 0]
    assert column(rows, "n_symbols")[-3:] == [4, 6, 0]
    assert column(rows, "n_repeat_words")[-2:] == [6, 500_000]
    assert not any(column(rows, "kept"))
    assert [
        row.kept
        for row in clean_lines(
            make_documents_df(spark, [(None, GOOD_TEXT)] * 2)
        ).collect()
    ] == [1, 1]
    assert clean_lines(documents(spark, [])).collect() == []
