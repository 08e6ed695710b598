"""Deduplication of repeated runs of lines, using only built-in Spark functions.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so it
only terminates the preceding suffixes. The remaining lines are suffix-sorted (`line_suffixes`).
Each suffix array interval with a long enough common prefix contains all occurrences of one maximal
run. The first occurrence, ordered by doc_id and then line number, is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.corpus import (
    fingerprint,
    deduplicate_by_id,
    select_texts,
    sanitise_text,
)
from quartermill.llm.line_suffixes import (
    POSITION_COLUMNS,
    suffix_array,
    with_lcp_intervals,
)
from quartermill.llm.shuffles import (
    broadcast_if_small,
    materialise,
    merge_spans,
    with_group_totals,
)

MIN_LINES = 2
LONG_LINE_CHARS = 40
MIN_EVIDENCE = 20
DOUBLINGS_PER_SORT = 4

_PADDING = " \t\n\v\f\r"
# Count long tokens as several words so that URLs and scripts without spaces are not underweighted.
_WORD = r"\S{1,8}"


def _lines(text: Column | str) -> Column:
    """Split text into lines, attaching blank lines to the preceding line."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _find_repeated_lines(texts: DataFrame, long_line_chars: int) -> DataFrame:
    """Return doc_id, line_no and line_id for every line that occurs more than once.

    ``is_run`` flags lines that qualify as a run on their own.
    """
    is_short = F.length("line") < long_line_chars
    lines = materialise(
        texts.select("doc_id", F.posexplode(_lines("text")).alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(_PADDING)))
        .select(
            *POSITION_COLUMNS,
            F.length("line").alias("n_chars"),
            F.when(is_short, F.regexp_count("line", F.lit(_WORD))).alias("n_words"),
            fingerprint("line").alias("digest"),
            F.monotonically_increasing_id().alias("serial"),
        ),
        "lines",
    ).filter(F.col("n_chars") > 0)
    lines_with_ids = with_group_totals(
        lines,
        ["digest"],
        POSITION_COLUMNS,
        line_id=(F.min, "serial"),
        copies=(F.sum, F.lit(1)),
    )
    evidence = (F.col("n_words") - 1) * F.col("copies")
    is_run = (F.col("n_chars") >= long_line_chars) | (evidence >= MIN_EVIDENCE)
    return lines_with_ids.filter(F.col("copies") > 1).select(
        *POSITION_COLUMNS, is_run.alias("is_run"), "line_id"
    )


def repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_line_chars: int = LONG_LINE_CHARS,
    doublings_per_sort: int = DOUBLINGS_PER_SORT,
) -> DataFrame:
    """Return doc_id, line_no, n_lines, copies and ``first`` for each duplicate of a run of lines.

    A run starts with ``min_lines`` repeated lines, or one line unlikely to repeat by chance, and
    extends as far as all its occurrences match. A suffix of a run is also a run. ``first`` is the
    position of the occurrence that is kept.

    A repeated long line always qualifies on its own. A short line qualifies if
    ``copies * (n_words - 1)`` reaches `MIN_EVIDENCE`, so six words need 4 occurrences and two words
    need 20. A single short word such as "Yes." never qualifies, regardless of frequency.
    """
    if min_lines < 1 or doublings_per_sort < 1:
        raise ValueError("min_lines and doublings_per_sort must be positive")
    lines = _find_repeated_lines(select_texts(deduplicate_by_id(docs)), long_line_chars)
    suffixes = suffix_array(lines, doublings_per_sort)
    depths = {"of_run": min_lines} | ({"of_line": 1} if min_lines > 1 else {})
    interval_structs = (
        F.struct(F.lit(depth).alias("depth"), F.col(name).alias("interval"))
        for name, depth in depths.items()
    )
    interval_members = (
        with_lcp_intervals(suffixes, depths)
        .select("*", F.inline(F.array(*interval_structs)))
        .filter((F.col("depth") == min_lines) | F.col("is_run"))
    )
    runs = with_group_totals(
        interval_members,
        ["depth", "interval"],
        ["task"],
        n_lines=(F.min, F.when(F.col("lcp") >= F.col("depth"), F.col("lcp"))),
        copies=(F.sum, F.lit(1)),
        first=(F.min, F.struct(*POSITION_COLUMNS)),
    )
    duplicates = runs.filter(F.struct(*POSITION_COLUMNS) != F.col("first"))
    return duplicates.select(*POSITION_COLUMNS, "n_lines", "copies", "first")


def delete_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the duplicates found by `repeated_runs` from each document.

    Returns doc_id, n_lines, n_removed_lines, ``spans`` (the removed line ranges), text and
    ``original`` (the full input row).

    A line is removed if and only if it occurred earlier and qualifies as a run on its own, or is
    part of ``min_lines`` consecutive lines that occurred earlier, including in the same document.
    Lines are trimmed before comparison. Blank lines are not counted and are kept or removed with
    the preceding line. Text without duplicates is returned unchanged, including null. Rows with a
    null id are dropped and the rest are deduplicated (see `deduplicate_by_id`). There is no limit
    on line count or length, and empty input returns an empty DataFrame.
    """
    stop = (F.col("line_no") + F.col("n_lines")).cast("int")
    spans = runs.select("doc_id", F.col("line_no").alias("start"), stop.alias("stop"))
    spans = broadcast_if_small(
        materialise(merge_spans(spans), "repeated-lines"), "spans"
    )
    docs = deduplicate_by_id(docs)
    joined = docs.join(spans, docs["doc_id"] == spans["doc_id"], "left").select(
        F.struct(docs["*"]).alias("original"),
        _lines(sanitise_text()).alias("lines"),
        F.coalesce(spans["spans"], F.array()).alias("spans"),
    )
    retained_slices = F.zip_with(
        F.array_prepend("spans.stop", 0),
        F.array_append("spans.start", F.size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    text = F.when(F.size("spans") > 0, F.array_join(F.flatten(retained_slices), "\n"))
    starts_blank = F.btrim(F.col("lines")[0], F.lit(_PADDING)) == ""
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span.stop - span.start
    )
    return joined.select(
        "original.doc_id",
        (F.size("lines") - starts_blank.cast("long")).alias("n_lines"),
        n_removed.cast("long").alias("n_removed_lines"),
        "spans",
        text.otherwise(F.col("original.text")).alias("text"),
        "original",
    )


def drop_repeated_lines(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply `delete_runs`, keeping the input columns and dropping documents that lose every line.

    If an ``n_chars`` column is present, it is recomputed for modified documents.
    """
    deduplicated = delete_runs(docs, runs)
    is_modified = F.col("n_removed_lines") > 0
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            is_modified, F.length("text").cast(docs.schema["n_chars"].dataType)
        )
        row = row.withField("n_chars", n_chars.otherwise(F.col("original.n_chars")))
    all_lines_removed = is_modified & (F.col("n_removed_lines") == F.col("n_lines"))
    return (
        deduplicated.filter(~all_lines_removed).select(row.alias("row")).select("row.*")
    )
