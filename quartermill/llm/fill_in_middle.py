"""Fill-in-the-middle transform for training autoregressive models to infill (Bavarian et al. 2022).

A document is split at two token boundaries, and its middle is moved to the end. Split points are
located using summaries of content-defined chunks (`chunk_summaries`). All randomness derives from
the seed and doc_id, so task retries produce the same output. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import slice_batches
from quartermill.llm.chunk_summaries import SummaryCache, TokenIndex
from quartermill.llm.corpus import select_texts

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_SCHEMA = "doc_id long, text string, n long, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class Sentinels:
    """Markers that precede each segment. They must not overlap, or the text cannot be restored."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __iter__(self) -> Iterator[str]:
        return iter((self.prefix, self.suffix, self.middle))

    def __post_init__(self) -> None:
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self, 2)
        )
        has_overlap = any(
            right.startswith(left[start:])
            for left, right in product(self, repeat=2)
            for start in range(1, len(left))
        )
        if has_nested_marker or has_overlap:
            raise ValueError("markers must not contain or overlap one another")


def _random_uint32(seed: int, index: int) -> Column:
    """Return a document's pseudorandom 32-bit integer at ``index`` (0-7); null for a null doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")


def _find_split_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = SummaryCache()
    for batch in slice_batches(batches):
        index = TokenIndex(batch["text"], cache)
        draws = np.array([batch["one_cut"], batch["other_cut"]])
        middle_start, middle_end = map(
            index.chars_in, np.sort(draws % (index.n_tokens + 1), axis=0)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": batch["text"],
                "n": index.n_tokens,
                "prefix_chars": middle_start,
                "middle_chars": middle_end - middle_start,
            }
        )


def fill_in_middle(
    docs: DataFrame,
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    markers: Sentinels = Sentinels(),
) -> DataFrame:
    """Return doc_id, token count ``n``, ``form``, prefix_chars, middle_chars and ``output`` per row.

    About ``percent`` of the documents are transformed. Of those, ``suffix_first_percent`` use
    suffix-prefix-middle order (form ``spm``) and the rest use prefix-suffix-middle (``psm``). Any
    segment may be empty, and equal split points produce an empty middle. The remaining documents
    stay ``plain`` with null lengths, as do any that contain a marker, have a null doc_id or are
    empty. Null text is treated as empty.

    Each text is split as a whole, regardless of length. Rows are processed independently, so
    duplicates are preserved and empty input produces empty output. Other columns are ignored.
    """
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("the shares must be from 0 to 100 percent")
    draws = {"one_cut": _random_uint32(seed, 0), "other_cut": _random_uint32(seed, 1)}
    splits = (
        select_texts(docs)
        .withColumns(draws)
        .fillna(0, list(draws))
        .mapInArrow(_find_split_points, _SPLIT_SCHEMA)
    )

    text, form = F.col("text"), F.col("form")
    should_transform = (text != "") & (_random_uint32(seed, 2) % 100 < percent)
    for marker in markers:
        should_transform &= ~text.contains(marker)
    segment_order = F.when(
        _random_uint32(seed, 3) % 100 < suffix_first_percent, SUFFIX_FIRST
    )
    fim_form = F.when(should_transform, segment_order.otherwise(PREFIX_FIRST))
    splits_with_form = splits.withColumn("form", fim_form.otherwise(PLAIN))

    n_prefix = F.col("prefix_chars").cast("int")
    n_middle = F.col("middle_chars").cast("int")
    prefix = F.concat(F.lit(markers.prefix), F.left(text, n_prefix))
    middle = F.concat(F.lit(markers.middle), F.substr(text, n_prefix + 1, n_middle))
    suffix = F.concat(F.lit(markers.suffix), F.substr(text, n_prefix + n_middle + 1))
    output = (
        F.when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    lengths = (
        F.when(form != PLAIN, F.col(c)).alias(c)
        for c in ("prefix_chars", "middle_chars")
    )
    return splits_with_form.select(
        "doc_id", "n", form, *lengths, output.alias("output")
    )


def restore_text(
    output_col: str = "output", form_col: str = "form", markers: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from the output and form columns of `fill_in_middle`."""

    def substring_before(text: Column, marker: str) -> Column:
        return F.substring_index(text, marker, 1)

    def substring_after(text: Column, marker: str) -> Column:
        return F.substring_index(text, marker, -1)

    context = substring_before(F.col(output_col), markers.middle)
    prefix = substring_before(substring_after(context, markers.prefix), markers.suffix)
    suffix = substring_before(substring_after(context, markers.suffix), markers.prefix)
    restored = F.concat(
        prefix, substring_after(F.col(output_col), markers.middle), suffix
    )
    return F.when(F.col(form_col) == PLAIN, F.col(output_col)).otherwise(restored)
