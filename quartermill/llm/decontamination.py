"""Detect benchmark items in documents, even when their parts have been reordered.

Documents and items are joined on seeds: n-grams of ``min_match`` tokens, or the whole item if it is
shorter. Each candidate pair is verified by greedy string tiling (`tiling`) and matches if the tiles
cover enough of the item. Tokens are lowercased alphanumeric runs, so matching ignores punctuation,
whitespace and case. In scripts written without spaces, each character is a token.

Full documents are never shuffled, and the benchmark can be any size: each task receives only a
fixed-size bitmap of the seeds, and only passages that pass this filter are sent downstream.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    slice_batches,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from quartermill.llm.corpus import (
    deduplicate_by_id,
    select_texts,
    sanitise_text,
    exclude_documents,
)
from quartermill.llm.shuffles import materialise, salted_join, with_group_totals
from quartermill.llm.tiling import GAP, greedy_tiles
from quartermill.llm.words import NOT_LETTERS_OR_DIGITS, Words, hash_strings

MIN_MATCH = 4
MIN_PERCENT = 50
# Overlaps with fewer tokens are treated as boilerplate, unless they cover the whole item.
MIN_TOKENS = 8
# A more saturated bitmap passes more false positives to the join but does not affect results.
BITMAP_BITS = 1 << 26

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

_TILE_TYPE = pa.struct(dict.fromkeys(["item_start", "doc_start", "length"], pa.int32()))
_MATCHES_SCHEMA = (
    "doc_id long, item_id long, n_tokens int, needed int, "
    "tiles array<struct<item_start int, doc_start int, length int>>"
)


def _tokenise(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenise texts and return the words with their token hashes."""
    words = Words.of(texts)
    spaced_vocab = pc.replace_substring_regex(
        words.vocabulary, _UNSPACED_SCRIPT_PATTERN, r" \1 "
    )
    words = replace(words, vocabulary=spaced_vocab).terms(NOT_LETTERS_OR_DIGITS)
    return words, hash_strings(words.vocabulary).view(np.int64)[words.codes] | 1


def _group_by_text(
    words: Words, values: np.ndarray, selection: np.ndarray | slice
) -> pa.ListArray:
    sizes = np.bincount(words.rows[selection], minlength=words.n_texts)
    return to_list_array(values[selection], sizes_to_offsets(sizes))


def _tokenise_items(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, tokens = _tokenise(batch["text"])
        widths = np.minimum(words.counts(), min_match)
        seeds = np.zeros(len(tokens), np.uint64)
        is_seed_start = np.zeros(len(tokens), bool)
        for width in np.unique(widths[widths > 0]).tolist():
            mask = (widths[words.rows] == width) & words.starts_window(width)
            seeds[mask], is_seed_start[mask] = words.window_hashes(width)[mask], True
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "width": widths.astype(np.int32),
                "pattern": _group_by_text(words, tokens, slice(None)),
                "seeds": _group_by_text(words, seeds.view(np.int64), is_seed_start),
            }
        )


def _build_seed_bitmap(items: DataFrame) -> np.ndarray:
    seed_bits = items.select(F.explode("seeds").alias("seed")).select(
        F.shiftright(F.pmod("seed", F.lit(BITMAP_BITS)), 6).alias("word"),
        F.expr("shiftleft(1L, int(pmod(seed, 64)))").alias("bits"),
    )
    bitmap_words = (
        seed_bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _extract_excerpts(
    bitmap: np.ndarray, widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each document's tokens covered by bitmap hits, with a gap marker after each run."""
    for batch in slice_batches(batches):
        words, tokens = _tokenise(batch["text"])
        is_covered = np.zeros(len(tokens), bool)
        hits = [np.zeros((2, 0), np.int64)]
        for width in widths:
            seeds = words.window_hashes(width).view(np.int64)
            bit_indices = seeds % (64 * len(bitmap))
            in_bitmap = bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1 > 0
            starts = np.flatnonzero(in_bitmap & words.starts_window(width))
            is_covered |= words.covered(starts, width)
            hits.append([words.rows[starts], seeds[starts]])
        rows, seeds = np.concatenate(hits, axis=1)
        n_seeds = np.bincount(rows, minlength=len(batch))
        in_excerpt = is_covered | np.roll(is_covered, 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "seeds": to_list_array(
                    seeds[rows.argsort(kind="stable")], sizes_to_offsets(n_seeds)
                ),
                "excerpt": _group_by_text(
                    words, np.where(is_covered, tokens, GAP), in_excerpt
                ),
                "places": _group_by_text(
                    words, concat_ranges(0, words.counts()), in_excerpt
                ),
            }
        )


def _select_discriminative_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return (item, seed) pairs, pruning frequent seeds that cannot produce a match on their own.

    Items often share boilerplate. Joining on it would pair all of them with every document that
    contains it, although any document that meets the coverage threshold also has a rarer seed.
    """
    item_cols = ["item", "n_tokens", "needed"]
    seeds = items.select(*item_cols, F.posexplode("seeds").alias("place", "seed"))
    seed_counts = with_group_totals(seeds, ["seed"], ["item"], uses=(F.sum, F.lit(1)))
    item_seeds = seed_counts.groupBy(item_cols).agg(
        F.sort_array(F.collect_list(F.struct("place", "seed", "uses"))).alias("seeds")
    )

    def get_max_seed_freq(position):
        covering_seeds = (
            F.get("seeds", position - offset) for offset in range(min_match)
        )
        return F.array_max(F.array(*(seed.uses for seed in covering_seeds)))

    freq_per_token = F.transform(
        F.sequence(F.lit(0), F.col("n_tokens") - 1), get_max_seed_freq
    )
    freq_cutoff = F.element_at(F.sort_array(freq_per_token, False), F.col("needed"))
    # Bind the cutoff as a lambda argument so it is evaluated once per item, not once per seed.
    rare_seeds = F.transform(
        F.array(freq_cutoff),
        lambda cutoff: F.filter("seeds", lambda seed: seed.uses <= cutoff).seed,
    )
    return item_seeds.select(
        "item", F.explode(F.array_distinct(rare_seeds[0])).alias("seed")
    )


def _tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            batch["pattern"],
            batch["excerpt"],
            batch["places"],
            batch["width"].to_pylist(),
        )
        tiles = [
            [
                (item_pos, doc_positions[excerpt_pos].as_py(), length)
                for item_pos, excerpt_pos, length in greedy_tiles(
                    pattern.as_py(), excerpt.as_py(), width
                )
            ]
            for pattern, excerpt, doc_positions, width in pairs
        ]
        yield batch.select(["doc_id", "item_id", "n_tokens", "needed"]).append_column(
            "tiles", pa.array(tiles, pa.list_(_TILE_TYPE))
        )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_percent: int = MIN_PERCENT,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Return each (doc_id, item_id) whose tiles cover at least ``min_percent`` of the item's tokens.

    The tiles must also cover at least ``min_tokens``, or the whole item if it is shorter. A
    single-word item therefore matches every document containing that word and is best excluded from
    the benchmark. ``coverage`` is the fraction covered and ``tiles`` holds zero-based token offsets.

    Null texts and texts without tokens never match, and long texts are not truncated. Duplicate
    items count once, and items with a null id are matched normally. Documents with a null id are
    dropped and the rest are deduplicated (see `deduplicate_by_id`). Other columns are ignored.
    If either table is empty, so is the result.
    """
    if min_match < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "min_match must be positive, and the threshold from 1 to 100 percent"
        )
    n_tokens = F.size("pattern")
    min_covered = F.ceil(n_tokens * float(min_percent) / 100).cast("int")
    items = materialise(
        benchmark.select(F.col("item_id").cast("long"), sanitise_text().alias("text"))
        .distinct()
        .mapInArrow(
            partial(_tokenise_items, min_match),
            "item_id long, width int, pattern array<long>, seeds array<long>",
        )
        .filter(n_tokens > 0)
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "n_tokens": n_tokens,
                "needed": F.least(n_tokens, F.greatest(min_covered, F.lit(min_tokens))),
            }
        ),
        "benchmark-items",
    )
    widths = items.agg(F.collect_set("width")).first()[0]
    excerpts = select_texts(deduplicate_by_id(docs)).mapInArrow(
        partial(_extract_excerpts, _build_seed_bitmap(items), widths),
        "doc_id long, seeds array<long>, excerpt array<long>, places array<long>",
    )
    excerpts = materialise(excerpts.filter(F.size("seeds") > 0), "excerpts")

    hits = excerpts.select("doc_id", F.explode(F.array_distinct("seeds")).alias("seed"))
    joined = salted_join(
        hits, _select_discriminative_seeds(items, min_match), "seed", ["doc_id"]
    )
    candidate_pairs = materialise(
        joined.select("doc_id", "item").distinct(), "seed-pairs"
    )
    tiled_pairs = (
        salted_join(candidate_pairs, items.drop("seeds"), "item", ["doc_id"])
        .join(excerpts.drop("seeds"), "doc_id")
        .mapInArrow(_tile_pairs, _MATCHES_SCHEMA)
    )
    n_covered = F.aggregate(
        "tiles", F.lit(0).cast("long"), lambda acc, tile: acc + tile.length
    )
    return tiled_pairs.filter(n_covered >= F.col("needed")).select(
        "doc_id", "item_id", (n_covered / F.col("n_tokens")).alias("coverage"), "tiles"
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate `benchmark_matches` per document: contaminated, n_items and the best-matching item.

    Coverage ties are broken by the smallest item_id. An uncontaminated document has a null
    item_id and a coverage of 0.
    """
    best_id = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        best_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    flagged = doc_ids.join(match_stats, "doc_id", "left").fillna(
        0, ["n_items", "coverage"]
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", is_contaminated, "n_items", "item_id", "coverage")


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents found by `benchmark_matches`, preserving all columns."""
    return exclude_documents(docs, matches)
