"""Term distribution divergence between the sources of a language, and their distinctive terms.

Identical texts within a language are deduplicated into one row with per-source counts, so each is
tokenised once. Sources are then compared by the triangular discrimination (Topsøe 2000)
of their smoothed term frequencies. Frequencies are integers scaled by 1e9, so results are exact.

The computation is sparse. All terms absent from a source have the same smoothed frequency there,
so each pair starts from a baseline that assumes both sources lack every term, and is then
corrected for the terms they contain.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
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
from quartermill.llm.corpus import fingerprint, sanitise_text
from quartermill.llm.shuffles import broadcast_if_small, materialise
from quartermill.llm.words import Words

MIN_DOCUMENTS = 10
TOP_TERMS = 10
FIXED_POINT_SCALE = 1_000_000_000
PSEUDO_COUNT = 2
# Number of (text, source, term) counts that a task expands per chunk.
COUNTS_AT_ONCE = 1 << 20

GROUP_KEYS = ["lang", "source"]

_COUNTS_SCHEMA = "lang string, source string, term string, n_docs long, count long"
# Terms are runs of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def collapse_copies(texts: DataFrame) -> DataFrame:
    """Deduplicate by lang and text, adding a ``sources`` array of ``(source, copies)`` counts.

    Both aggregations combine map-side, so each task shuffles a text only once, however many
    duplicates it has.
    """
    # A non-nullable join key avoids an inferred null check that would hash every text again.
    digest = F.coalesce(fingerprint("text"), F.lit(b""))
    hashed = texts.withColumn("digest", digest)
    dedup_keys = ["lang", "digest"]
    source_counts = (
        hashed.groupBy(*dedup_keys, "source")
        .agg(F.count("*").alias("copies"))
        .groupBy(dedup_keys)
        .agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    )
    deduplicated = hashed.drop("source").dropDuplicates(dedup_keys)
    return deduplicated.join(source_counts, dedup_keys).drop("digest")


def _term_counts(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and a CSR document-term matrix: term codes, counts and row offsets."""
    data, offsets = get_string_buffers(texts)
    normalised = pack_binary(
        np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8), offsets
    )
    words = Words.of(normalised.view(pa.string()))
    packed_keys, counts = np.unique(words.rows << 32 | words.codes, return_counts=True)
    sizes = np.bincount(packed_keys >> 32, minlength=len(texts))
    return words.vocabulary, packed_keys % 2**32, counts, sizes_to_offsets(sizes)


def _count_weighted_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise each text once and count terms per source, weighted by its number of copies."""
    for batch in slice_batches(batches):
        vocabulary, codes, counts, offsets = _term_counts(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)), batch["sources"].value_lengths().to_numpy()
        )
        langs, (sources, copies) = (
            batch["lang"].take(rows),
            batch["sources"].flatten().flatten(),
        )
        group_codes = [
            column.dictionary_encode().indices for column in (langs, sources)
        ]
        _, first_indices, group_ids = np.unique(
            group_codes, axis=1, return_index=True, return_inverse=True
        )
        sizes = np.diff(offsets)[rows]
        for start, stop in group_by_size(sizes, COUNTS_AT_ONCE):
            source_indices = np.repeat(np.arange(start, stop), sizes[start:stop])
            term_indices = concat_ranges(offsets[rows[start:stop]], sizes[start:stop])
            keys = group_ids[source_indices] << 32 | codes[term_indices]
            order = keys.argsort()
            run_starts = run_offsets(keys[order])[:-1]
            keys = keys[order[run_starts]]
            weights = copies.to_numpy()[source_indices[order]]
            yield pa.record_batch(
                {
                    "lang": langs.take(first_indices[keys >> 32]),
                    "source": sources.take(first_indices[keys >> 32]),
                    "term": vocabulary.take(keys % 2**32),
                    "n_docs": np.add.reduceat(weights, run_starts),
                    "count": np.add.reduceat(
                        weights * counts[term_indices[order]], run_starts
                    ),
                }
            )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-source ``count`` and the ``lang_count`` of terms meeting ``min_documents``."""
    counts = (
        collapse_copies(texts)
        .mapInArrow(_count_weighted_terms, _COUNTS_SCHEMA)
        .groupBy(*GROUP_KEYS, "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("count").alias("count"))
    )
    term_window = Window.partitionBy("term", "lang")
    return (
        materialise(counts, "source-counts")
        .withColumn("lang_docs", F.sum("n_docs").over(term_window))
        .withColumn("lang_count", F.sum("count").over(term_window))
        .filter(F.col("lang_docs") >= min_documents)
        .select(*GROUP_KEYS, "term", "count", "lang_count")
    )


def _smoothed_frequency(count: Column, size: str) -> Column:
    """Return the smoothed ratio of ``count`` to ``size`` as a fixed-point integer of at least 1."""
    scaled = (count + PSEUDO_COUNT).cast("decimal(20)") * FIXED_POINT_SCALE
    return 1 + F.call_function(
        "div", scaled, F.col(size) + PSEUDO_COUNT * F.col("n_terms")
    )


def _chi_square_distance(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(column) if isinstance(column, str) else column for column in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compute_group_stats(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """Return each group's ``size``, language totals, and smoothed frequency for absent terms."""
    sizes = kept.groupBy(GROUP_KEYS).agg(F.sum("count").alias("size"))
    lang_totals = kept.groupBy("lang").agg(
        F.sum("count").alias("lang_size"), F.count_distinct("term").alias("n_terms")
    )
    return (
        texts.select(GROUP_KEYS)
        .distinct()
        .join(sizes, GROUP_KEYS, "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
        .withColumn(
            "absent",
            F.when(
                F.col("n_terms") > 0, _smoothed_frequency(F.lit(0), "size")
            ).otherwise(1),
        )
    )


def _repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Spread a small input over all shuffle partitions before it fans out into source pairs."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _source_distances(freqs: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Sum the distances over all frequent terms for each source pair (``source``, ``item``)."""
    other_sources = (
        broadcast_if_small(group_stats)
        .select(*GROUP_KEYS, "absent")
        .toDF("lang", "item", "lacking")
    )
    absent_distance = _chi_square_distance("absent", "lacking")
    baseline = (
        _repartition_for_fanout(group_stats, *GROUP_KEYS)
        .join(other_sources, "lang")
        .filter(F.col("source") < F.col("item"))
        .select(
            *GROUP_KEYS, "item", (F.col("n_terms") * absent_distance).alias("value")
        )
    )
    # Group by frequency: equal counts get the same correction, and a source has few distinct counts.
    one_sided_corrections = (
        _repartition_for_fanout(
            freqs.groupBy(*GROUP_KEYS, "absent", "share").count(), *GROUP_KEYS, "share"
        )
        .join(other_sources, "lang")
        .filter(F.col("source") != F.col("item"))
        .select(
            *GROUP_KEYS,
            "item",
            F.col("count")
            * (_chi_square_distance("share", "lacking") - absent_distance),
        )
    )
    # Per-term source pairs are aggregated map-side, so the exploded rows are never shuffled.
    remaining_sources = F.slice("holders", F.col("place") + 2, F.size("holders"))
    already_counted = (
        _chi_square_distance("share", "lacking")
        + _chi_square_distance("absent", "other")
        - absent_distance
    )
    shared_term_corrections = (
        _repartition_for_fanout(freqs, "lang", "term")
        .groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "share", "absent")).alias("holders"))
        .select("lang", "holders", F.posexplode("holders").alias("place", "holder"))
        .select(
            "lang",
            "holder.*",
            F.inline(remaining_sources).alias("item", "other", "lacking"),
        )
        .select(
            *GROUP_KEYS,
            "item",
            _chi_square_distance("share", "other") - already_counted,
        )
    )
    pair_keys = F.least("source", "item").alias("source"), F.greatest(
        "source", "item"
    ).alias("item")
    reversed_pair = F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")
    )
    return (
        baseline.union(one_sided_corrections)
        .union(shared_term_corrections)
        .groupBy("lang", *pair_keys)
        .agg(F.sum("value").alias("value"))
        .select(
            "lang",
            F.inline(F.array(F.struct("source", "item"), reversed_pair)),
            "value",
        )
    )


def _rank_items(part: str, rows: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return rows.select(
        *GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Compare sources within each language, returning lang, source, part, item, value and rank.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents.
    Part ``pair`` ranks all other sources in the language by distance, from 0 for identical
    distributions to about two billion. Part ``term`` lists the ``top_terms`` most overrepresented
    terms of a source relative to its whole language. Ranks are by descending value, with ties
    broken by the item's UTF-8 bytes.

    A null text, lang or source is treated as an empty string. A source with no terms still gets
    pair rows, with distance 0 if its language's vocabulary is empty. Texts are not truncated, and
    every duplicate row is counted. doc_id and all other columns are ignored. Empty input gives
    empty output.
    """
    if min_documents < 1 or top_terms < 0:
        raise ValueError("min_documents must be positive, and top_terms not negative")
    texts = docs.select(
        *(sanitise_text(name).alias(name) for name in (*GROUP_KEYS, "text"))
    )
    frequent_terms = materialise(
        _count_frequent_terms(texts, min_documents), "source-terms"
    )
    group_stats = materialise(
        _compute_group_stats(texts, frequent_terms), "source-groups"
    )
    freqs = frequent_terms.join(broadcast_if_small(group_stats), GROUP_KEYS)
    freqs = freqs.withColumn("share", _smoothed_frequency(F.col("count"), "size"))
    overrepresented = (
        freqs.withColumn("usual", _smoothed_frequency(F.col("lang_count"), "lang_size"))
        .filter(F.col("share") > F.col("usual"))
        .select(
            *GROUP_KEYS,
            F.col("term").alias("item"),
            _chi_square_distance("share", "usual").alias("value"),
        )
    )
    distinctive_terms = _rank_items("term", overrepresented).filter(
        F.col("rank") <= top_terms
    )
    return _rank_items("pair", _source_distances(freqs, group_stats)).union(
        distinctive_terms
    )
