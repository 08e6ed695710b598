"""Heuristic quality filtering: drop non-prose lines, then reject documents that lose too much text.

The rules follow published web corpus pipelines (Raffel et al. 2020, Penedo et al. 2023). Words are
delimited by ASCII whitespace (space and control characters 9 to 13).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quartermill.llm.arrays import (
    slice_batches,
    to_list_array,
    sizes_to_offsets,
    get_string_buffers,
)
from quartermill.llm.corpus import select_texts
from quartermill.llm.words import Words

SYMBOLS = b"#*$%&|<>"
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？؟।]|:\s*$"""
REPEATED_PUNCTUATION = r"[!?#*$%&<>=~^]{2}"
MENU_SEPARATORS = ["|", "/", ">", ">>", "»", "›", "·", "•", "::"]
NAVIGATION = (
    r"^\W*(home|menu|next|previous|back to top|skip to( main)? content|read more|click here"
    r"|(log|sign) ?(in|out|up)|share (this|on \w+)|page \d+( of \d+)?)\W*$"
)
BOILERPLATE = (
    r"all rights reserved|copyright\W+(c\W+)?\d{4}|©|(licensed|released) under|privacy policy"
    r"|terms (of use|of service|and conditions)|cookie policy|uses? (of )?cookies"
    r"|enable javascript|subscribe to our|powered by|lorem ipsum"
)
REPEAT_WINDOW = 3

_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, n_punctuation_lines long, "
    "n_navigation_lines long, n_boilerplate_lines long, lost_share double, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Line-level shares are fractions of the line's word count.

    A line of any length counts as a notice if it has at most ``max_notice_words`` words per
    matched notice phrase.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_stacked_share: float = 0.3
    max_upper_share: float = 0.8
    max_separator_share: float = 0.2
    max_notice_words: int = 30
    max_lost_share: float = 0.3


def _symbol_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets))


def _repeat_word_counts(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    ngram_ids = words.rows[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return np.bincount(
        words.rows[words.covered(starts, REPEAT_WINDOW)], minlength=words.n_texts
    )


def _find_line_violations(
    lines: pa.Array, words: Words, is_duplicate: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    """Return a boolean mask of violating lines for each rule. Blank lines are never flagged."""
    n_words = words.counts()

    def word_ratio(mask):
        return words.totals(mask) / np.maximum(n_words, 1)

    def is_notice(pattern):
        n_matches = np.asarray(
            pc.count_substring_regex(lines, pattern, ignore_case=True), np.int64
        )
        return (n_words > 0) & (n_words <= n_matches * rules.max_notice_words)

    no_sentence_end = (n_words > 0) & ~np.asarray(
        pc.match_substring_regex(lines, SENTENCE_END)
    )
    repeated_punct_ratio = word_ratio(
        pc.match_substring_regex(words.vocabulary, REPEATED_PUNCTUATION)
    )
    is_uppercase = (n_words > 3) & (
        word_ratio(pc.utf8_is_upper(words.vocabulary)) > rules.max_upper_share
    )
    separator_ratio = word_ratio(pc.is_in(words.vocabulary, pa.array(MENU_SEPARATORS)))
    return {
        "punctuation": no_sentence_end
        | (repeated_punct_ratio > rules.max_stacked_share)
        | is_uppercase,
        "navigation": (separator_ratio > rules.max_separator_share)
        | is_notice(NAVIGATION),
        "boilerplate": is_duplicate | is_notice(BOILERPLATE),
    }


def _clean_batch(batch: pa.RecordBatch, rules: QualityRules) -> pa.RecordBatch:
    doc_lines = pc.split_pattern(batch["text"], "\n")
    lines = doc_lines.flatten()
    doc_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(doc_lines).to_numpy()
    )
    words = Words.of(lines)

    def sum_by_doc(line_values):
        return np.bincount(doc_indices, line_values, len(batch)).astype(np.int64)

    line_words = words.counts()
    line_chars = words.totals(pc.utf8_length(words.vocabulary))
    line_keys = doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(line_keys).duplicated() & (line_words > 0)
    violations = _find_line_violations(lines, words, is_duplicate, rules)
    is_removed = np.any(list(violations.values()), axis=0)

    n_words = sum_by_doc(line_words)
    word_chars = sum_by_doc(line_chars)
    n_repeat_words = _repeat_word_counts(
        Words(words.vocabulary, words.codes, doc_indices[words.rows], len(batch))
    )
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    lost_share = sum_by_doc(line_chars * is_removed) / np.maximum(word_chars, 1)
    valid_lines = to_list_array(
        lines.filter(~is_removed), sizes_to_offsets(sum_by_doc(~is_removed))
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": _symbol_counts(batch["text"]),
            "n_dup_lines": sum_by_doc(is_duplicate),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= rules.max_lost_share),
            **{
                f"n_{rule}_lines": sum_by_doc(mask) for rule, mask in violations.items()
            },
            "lost_share": lost_share,
            "clean_text": pc.binary_join(valid_lines, "\n"),
        }
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that violate a rule and flag which documents to keep. Does not shuffle.

    * Punctuation: the line has no sentence terminator, has too much repeated punctuation
      (``!!``, ``###``) or is mostly uppercase.
    * Navigation: the line is a menu (``a | b | c``) or link text such as "Back to top".
    * Boilerplate: the line is a legal or cookie notice, or duplicates an earlier line of the same
      document. Longer lines need more notice phrases, so prose that only mentions one is kept.

    ``base_failed`` flags texts that are too short or too repetitive before cleaning. ``kept`` also
    requires ``lost_share``, the fraction of word characters removed, to be within the limit.
    ``clean_text`` holds the remaining lines, and the other columns are the supporting counts.
    Null or empty texts have no words and fail. Long texts are not truncated. Rows are evaluated
    independently, so null and duplicate ids pass through and empty input gives empty output. Other
    input columns are ignored.
    """

    def clean_partition(batches):
        return (_clean_batch(batch, rules) for batch in slice_batches(batches))

    return select_texts(docs).mapInArrow(clean_partition, _SCHEMA)
