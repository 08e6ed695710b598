"""Exact substring deduplication with suffix arrays (Lee et al. 2022).

A single suffix array over the whole corpus would have to fit on one machine, so the corpus is
sharded such that identical windows always land in the same shard. A window's *anchor* is the
minimum hash of its byte n-grams (its minimizer), and consecutive windows with the same anchor form
a *segment*.

1. List the segments without their text. A segment whose anchor occurs only once cannot repeat, and
   a segment with an exact duplicate repeats in full.
2. Extract the text of one copy of each segment that shares its anchor with a different segment.
   Segments of a skewed anchor go back to step 1 as separate texts, with longer n-grams.
3. Sort the suffixes of each shard's segments on disk (`induced_sort`). A window repeats if its
   suffix shares a prefix of at least the window length with a neighbour in the suffix array.
4. Merge the repeated windows of each document into spans and remove them.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartermill.llm.arrays import (
    group_by_size,
    slice_batches,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    get_string_buffers,
    run_offsets,
)
from quartermill.llm.corpus import deduplicate_by_id, select_texts
from quartermill.llm.disk_queue import (
    BLOCK,
    DiskQueue,
    Tape,
    blocks,
    concat_records,
    create_sort_queue,
)
from quartermill.llm.induced_sort import sort_suffixes
from quartermill.llm.shuffles import (
    broadcast_if_small,
    materialise,
    merge_spans,
    with_group_totals,
)
from quartermill.llm.words import GOLDEN_RATIO_64

MIN_BYTES = 200
MAX_SEGMENT_WINDOWS = 512
MAX_VARIANTS = 4096
# Maximum number of windows that share an anchor after each split of a skewed anchor.
SPLIT_WINDOWS = (16, 1)
# A shard can be any size, but sorting it needs about 30 times that size in scratch space.
SHARDS_PER_PARTITION = 2
MIN_SHARD_BYTES = 128 << 10

# A piece is a document or one of its segments. ``origin`` is its byte offset in the document.
_PIECE_KEYS = ["doc_id", "origin"]
_SEGMENT_METADATA_SCHEMA = (
    "doc_id long, origin long, start long, size long, anchor long, recurs boolean, digest binary, "
    "stands_for int"
)
_SEGMENT_TEXT_SCHEMA = (
    "doc_id long, origin long, size long, anchor long, is_crowded boolean, text binary"
)
_SPANS_SCHEMA = "doc_id long, start long, stop long"
_END, _SEPARATOR, _FIRST_BYTE = range(3)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered += step
    return values


def _find_anchor_runs(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Return the start and anchor of each run of windows, and whether the anchor recurs in it.

    Two windows in the same run can be identical only if the anchor recurs, as in periodic text.
    """

    def combine_hashes(left, right, step):
        return left * np.uint64(pow(GOLDEN_RATIO_64, step, 2**64)) + right

    hashes = _rolling_reduce(
        data * np.uint64(GOLDEN_RATIO_64), gram, combine_hashes
    ).view(np.int64)
    anchors = _rolling_reduce(
        hashes, length - gram + 1, lambda left, right, _: np.minimum(left, right)
    )
    starts = run_offsets(anchors)[:-1]
    anchor_recurs = np.append(hashes[: len(anchors) - 1] == anchors[1:], False)
    return np.array(
        [starts, anchors[starts], np.logical_or.reduceat(anchor_recurs, starts)]
    )


def find_segments(texts: pa.Array, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Group windows into segments and return each one's row, start, size, anchor and recurs flag."""
    data, offsets = get_string_buffers(texts)
    n_windows = max(len(data) - length + 1, 0)
    block_runs = [np.zeros((3, 0), np.int64)]
    for start, stop in blocks(n_windows):
        block_runs.append(
            _find_anchor_runs(data[start : stop + length - 1], length, gram)
        )
        block_runs[-1][0] += start
    run_starts, anchors, recurs = np.concatenate(block_runs, axis=1)

    bounds = np.unique(
        np.concatenate([run_starts, offsets, offsets - length + 1]).clip(0, n_windows)
    )
    n_parts = -(-np.diff(bounds) // MAX_SEGMENT_WINDOWS)
    starts = (
        np.repeat(bounds[:-1], n_parts)
        + concat_ranges(0, n_parts) * MAX_SEGMENT_WINDOWS
    )
    sizes = np.diff(starts, append=n_windows) + length - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    sizes = sizes[in_bounds]
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    return (
        rows,
        starts - offsets[rows],
        sizes,
        anchors[run_indices],
        recurs[run_indices] > 0,
    )


def _iter_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator:
    data, offsets = get_string_buffers(texts)
    data, starts = data.tobytes(), offsets[rows] + starts
    return (
        data[start:stop]
        for start, stop in zip(starts.tolist(), (starts + sizes).tolist())
    )


def _list_segments(
    length: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segment metadata without the text, pre-aggregating anchor counts per batch slice.

    The first segment with each anchor holds the slice's count in ``stands_for``. The others hold 0
    and need no global count, because their anchor is already known to repeat.
    """
    for batch in slice_batches(batches):
        rows, starts, sizes, anchors, recurs = find_segments(
            batch["text"], length, gram
        )
        digests = map(
            xxhash.xxh3_128_digest, _iter_substrings(batch["text"], rows, starts, sizes)
        )
        _, first_indices, counts = np.unique(
            anchors, return_index=True, return_counts=True
        )
        anchor_counts = np.zeros(len(rows), np.int32)
        anchor_counts[first_indices] = counts
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _PIECE_KEYS},
                "start": starts,
                "size": sizes,
                "anchor": anchors,
                "recurs": recurs,
                "digest": pa.array(list(digests), pa.binary()),
                "stands_for": anchor_counts,
            }
        )


def _find_candidate_segments(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    is_known_repeat = F.col("stands_for") == 0
    salted_window = Window.partitionBy(
        "anchor", F.when(is_known_repeat, F.hash(*_PIECE_KEYS, "start"))
    )
    return (
        pieces.mapInArrow(
            partial(_list_segments, length, gram), _SEGMENT_METADATA_SCHEMA
        )
        .withColumn("occurrences", F.sum("stands_for").over(salted_window))
        .filter((F.col("occurrences") != 1) | F.col("recurs"))
        .drop("stands_for", "occurrences")
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = np.repeat(
            np.arange(len(batch)), batch["segments"].value_lengths().to_numpy()
        )
        starts, sizes, anchors, is_skewed = map(
            np.asarray, batch["segments"].flatten().flatten()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "origin": batch["origin"].to_numpy()[rows] + starts,
                "size": sizes,
                "anchor": anchors,
                "is_crowded": is_skewed,
                "text": pa.array(
                    list(_iter_substrings(batch["text"], rows, starts, sizes)),
                    pa.binary(),
                ),
            }
        )


def _segments_to_compare(
    pieces: DataFrame, variants: DataFrame, can_split: bool
) -> DataFrame:
    """Extract the distinct segments that may share a window with another segment or themselves."""
    n_variants = F.col("n_variants")
    is_skewed = (n_variants > MAX_VARIANTS) & F.lit(can_split)
    segments_by_piece = (
        with_group_totals(
            variants, ["anchor"], [*_PIECE_KEYS, "start"], n_variants=(F.sum, F.lit(1))
        )
        .filter((n_variants > 1) | F.col("recurs"))
        .groupBy(_PIECE_KEYS)
        .agg(
            F.collect_list(F.struct("start", "size", "anchor", is_skewed)).alias(
                "segments"
            )
        )
    )
    return pieces.join(segments_by_piece, _PIECE_KEYS).mapInArrow(
        _extract_segments, _SEGMENT_TEXT_SCHEMA
    )


def _find_repeated_windows(symbols: Tape, length: int) -> DiskQueue:
    """Queue, by position, the suffixes that share a ``length``-symbol prefix with a neighbour."""
    suffixes = sort_suffixes(symbols, _FIRST_BYTE + 256, length)
    repeated = create_sort_queue(
        suffixes.dtype, "position", len(suffixes), len(suffixes)
    )
    for start, stop in blocks(len(suffixes)):
        block = suffixes.read(start, stop + 1)
        matches_previous = np.append(block["prefix"] >= length, False)[
            : stop - start + 1
        ]
        repeated.push(
            block.take(np.flatnonzero(matches_previous[:-1] | matches_previous[1:]))
        )
    return repeated


def search_shard(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Spool a shard's segments to disk and yield the spans of their repeated windows."""
    symbols = Tape(np.int16)
    segments = Tape([(name, np.int64) for name in ("first", "size", *_PIECE_KEYS)])
    for batch in slice_batches(batches):
        data, offsets = get_string_buffers(batch["text"])
        segment_starts = len(symbols) + offsets[:-1] + np.arange(len(batch))
        records = np.column_stack(
            [segment_starts, np.diff(offsets), *batch.select(_PIECE_KEYS)]
        )
        segments.append(records.view(segments.dtype).ravel())
        symbols.append(
            np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
        )
    symbols.append(np.array([_END]))

    repeated = _find_repeated_windows(symbols, length)
    while len(records := segments.consume(BLOCK)):
        for first, last in group_by_size(records["size"], BLOCK):
            chunk = records[first:last]
            end = int(chunk["first"][-1] + chunk["size"][-1] + 1)
            windows = concat_records(repeated.drain(end), repeated.dtype)["position"]
            segment_indices = chunk["first"].searchsorted(windows, "right") - 1
            in_bounds = (
                windows + length <= (chunk["first"] + chunk["size"])[segment_indices]
            )
            windows = windows[in_bounds]
            segment_indices = segment_indices[in_bounds]
            runs = run_offsets(windows - np.arange(len(windows)))
            run_segments = chunk.take(segment_indices[runs[:-1]])
            starts = run_segments["origin"] + windows[runs[:-1]] - run_segments["first"]
            stops = starts + np.diff(runs) + length - 1
            yield pa.record_batch(
                {"doc_id": run_segments["doc_id"], "start": starts, "stop": stops}
            )


def _find_repeated_spans(
    pieces: DataFrame, length: int, gram: int, *longer_grams: int
) -> DataFrame:
    """Return spans that cover exactly the repeated windows, using ``gram``-byte anchors.

    Identical windows have the same anchor, so the segments of a skewed anchor can be searched
    independently. The last n-gram size equals the window length.
    """
    segment_keys = [*_PIECE_KEYS, "start"]
    candidates = materialise(_find_candidate_segments(pieces, length, gram), "suspects")
    variants = candidates.groupBy("anchor", "digest", "size").agg(
        F.count("*").alias("copies"),
        F.max("recurs").alias("recurs"),
        *(F.first(name).alias(name) for name in segment_keys),
    )
    variants = materialise(variants.drop("digest"), "variants")
    segments = materialise(
        _segments_to_compare(pieces, variants, bool(longer_grams)), "segments"
    )

    is_skewed = F.col("is_crowded")
    n_skewed, n_bytes = segments.agg(
        F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("size")))
    ).first()
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = min(
        SHARDS_PER_PARTITION * n_partitions, 1 + (n_bytes or 0) // MIN_SHARD_BYTES
    )
    shards = segments.filter(~is_skewed).repartitionByRange(n_shards, "anchor")
    shard_spans = shards.mapInArrow(partial(search_shard, length), _SPANS_SCHEMA)

    start = F.col("origin") + F.col("start")
    duplicates = candidates.join(
        variants.filter(F.col("copies") == 1), segment_keys, "left_anti"
    )
    spans = shard_spans.union(duplicates.select("doc_id", start, start + F.col("size")))
    if not n_skewed:
        return spans
    skewed_segments = segments.filter(is_skewed).select(*_PIECE_KEYS, "text")
    return spans.union(_find_repeated_spans(skewed_segments, length, *longer_grams))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = get_string_buffers(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        starts, stops = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        bounds = (offsets[rows, None] + np.column_stack([starts, stops])).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0, np.diff([0, *bounds, len(data)])
        )
        n_removed = np.bincount(rows, stops - starts, len(batch)).astype(np.int64)
        remaining_text = pack_binary(
            data[keep_mask], sizes_to_offsets(np.diff(offsets) - n_removed)
        )
        yield batch.select(["doc_id", "n_bytes", "spans"]).append_column(
            "kept", remaining_text
        )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first, even if they overlap or are in the same
    document. Matches never cross document boundaries. Returns one row per document with doc_id,
    n_bytes, the removed ``spans`` as byte offsets, and the remaining text in ``kept``. That column
    is binary because a span may end inside a multi-byte character.

    Null text is treated as empty. Long texts are searched in full, and their segments may be spread
    over any number of shards. Rows with a null id are dropped and the rest are deduplicated by id
    (see `deduplicate_by_id`). Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_bytes < 2**15 - 1:
        raise ValueError("min_bytes must be positive and fit 15 bits")
    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    grams = -(-min_bytes // 4), *(
        max(min_bytes - n_windows + 1, 1) for n_windows in SPLIT_WINDOWS
    )
    spans = _find_repeated_spans(
        texts.withColumn("origin", F.lit(0).cast("long")), min_bytes, *grams
    )
    spans = materialise(merge_spans(spans), "repeated-spans")
    return (
        texts.join(broadcast_if_small(spans, "spans"), "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn("n_bytes", F.length("text").cast("long"))
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, spans array<struct<start long, stop long>>, kept binary",
        )
    )
