import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quartermill.llm.line_dedup import delete_runs, drop_repeated_lines, repeated_runs
from quartermill.llm.line_suffixes import suffix_array
from quartermill.llm.queries import line_removals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    make_dirty_documents,
)


def brute_force(texts, min_lines):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - min_lines + 1):
            run = tuple(lines[start : start + min_lines])
            if run in seen:
                removed.update(range(start, start + min_lines))
            seen.add(run)
        yield "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )


@pytest.mark.parametrize("doublings_per_sort", [1, 2])
def test_suffix_array_matches_naive_sort(spark, many_tasks, doublings_per_sort):
    rng = random.Random(0)
    sequences = [rng.choices([1, 2], [4, 1], k=rng.randrange(1, 14)) for _ in range(15)]
    sequences += [[1] * 13, *sequences[:3], *[[2]] * 60]
    rows = [
        (doc_id, *line)
        for doc_id, line_ids in enumerate(sequences)
        for line in enumerate(line_ids)
    ]
    lines_df = spark.createDataFrame(rows, "doc_id long, line_no int, line_id long")
    actual = suffix_array(lines_df, doublings_per_sort).orderBy("place").collect()
    expected = sorted(
        (sequences[doc_id][line_no:], doc_id, line_no) for doc_id, line_no, _ in rows
    )
    assert [(row.doc_id, row.line_no) for row in actual] == [
        suffix[1:] for suffix in expected
    ]
    expected_lcp = [len(commonprefix([a[0], b[0]])) for a, b in pairwise(expected)]
    assert [row.lcp for row in actual] == [0, *expected_lcp]


@pytest.mark.parametrize("min_lines", [1, 4])
def test_deletions_match_brute_force(spark, many_tasks, min_lines):
    rng = random.Random(min_lines)
    texts = [
        "\n".join(rng.choices("aaabbcd", k=rng.randrange(1, 25))) for _ in range(30)
    ]
    docs = documents(spark, texts)
    rows = collect_by_id(delete_runs(docs, repeated_runs(docs, min_lines)))
    assert column(rows, "text") == list(brute_force(texts, min_lines))


def reference_deduplicate_lines(texts):
    """Deduplicate lines using the default rule. Each line includes its trailing blank lines."""
    doc_lines = [re.split(r"\n(?=[^\S\n]*\S)", text, flags=re.ASCII) for text in texts]
    line_counts = Counter(
        line.strip(" \t\n\v\f\r") for lines in doc_lines for line in lines
    )
    seen = set()
    for lines in doc_lines:
        stripped, removed = [line.strip(" \t\n\v\f\r") for line in lines], set()
        for line_no, line in enumerate(stripped):
            repetition_score = line_counts[line] * (
                len(re.findall(r"\S{1,8}", line, re.ASCII)) - 1
            )
            pair = tuple(stripped[line_no : line_no + 2])
            if line in seen and (len(line) >= 40 or repetition_score >= 20):
                removed.add(line_no)
            if line and len(pair) == 2 and pair in seen:
                removed.update([line_no, line_no + 1])
            seen.update([line, pair])
        yield "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )


def test_default_rule_matches_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    lines = ["Yes.", " Yes.", "", "two words", "a b c d e f", "x" * 40]
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        "\n".join(rng.choices([*lines, f"{n}a", f"{n}b"], k=5)) for n in range(40)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_by_id(line_removals(spark, str(tmp_path)))
    assert column(rows, "text") == list(reference_deduplicate_lines(texts))


def test_maximal_runs_long_lines_and_edge_cases(spark):
    expected_by_input = {
        "one\ntwo\nthree\nend": "one\ntwo\nthree\nend",
        "\nstart\n\n one\r\n\ntwo\nthree\n \nstop\n": "\nstart\n\nstop\n",
        "three\nalone\none": "three\nalone\none",
        f"{'x' * 39}\n1\n{'y' * 40}": f"{'x' * 39}\n1\n{'y' * 40}",
        f"{'x' * 39}\n2\n{'y' * 40}": f"{'x' * 39}\n2",
        "again\n" * 5000: "again",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = make_dirty_documents(spark, [*expected_by_input, "y" * 40]).withColumn(
        "n_chars", F.lit(-1)
    )
    runs = repeated_runs(docs)
    expected_run_and_suffix = [(1, 2, 3, 2, (0, 0)), (1, 3, 2, 2, (0, 1))]
    assert sorted(runs.filter("doc_id = 1").collect()) == expected_run_and_suffix
    deduped_df = drop_repeated_lines(docs, runs)
    assert deduped_df.dtypes == docs.dtypes
    rows = collect_by_id(deduped_df)
    assert column(rows, "text") == list(expected_by_input.values())
    assert column(rows, "n_chars")[:3] == [-1, 13, -1]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert delete_runs(docs, repeated_runs(docs)).collect() == []
