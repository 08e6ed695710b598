"""An exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

If A is the document-by-n-gram incidence matrix, A times its transpose gives the intersection size
of every pair. The full product is never materialised:

1. Rows and columns that cannot reach the threshold are pruned (`incidence`).
2. Documents with identical sets are deduplicated, and the rest split into blocks of bounded size.
3. Two blocks are multiplied only if their prefixes share a column and their documents' set sizes
   can meet the threshold (`block_product`).
4. The resulting links are grouped into connected components.

A shingle set holds a text's distinct word n-grams, with ASCII letters lowercased. A text with fewer
than n words is a single n-gram. A null text or one without words has an empty set and matches
nothing. Rows with a null id are dropped, and rows are deduplicated by id (see `deduplicate_by_id`).
Texts are never truncated, other columns are ignored, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.block_product import LINKS_SCHEMA, multiply
from quartermill.llm.components import connected_components
from quartermill.llm.corpus import deduplicate_by_id, exclude_documents
from quartermill.llm.incidence import incidence_rows
from quartermill.llm.shuffles import materialise, salted_join, with_group_totals

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_ROWS = 512
BLOCK_CELLS = 1 << 18


def _deduplicate_shingle_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each linkable document's canonical id (``original``), and the canonical rows."""
    copies = with_group_totals(
        rows.filter(F.col("digest").isNotNull()).select("doc_id", "digest"),
        ["digest"],
        ["doc_id"],
        original=(F.min, "doc_id"),
        copies=(F.sum, F.lit(1)),
    )
    copies = materialise(copies.drop("digest"), "equal-sets")
    canonical = copies.filter(F.col("doc_id") == F.col("original")).select(
        "doc_id", "copies"
    )
    return copies, rows.join(canonical, "doc_id").withColumn(
        "crowd", F.lit(None).cast("long")
    )


def _split_into_blocks(rows: DataFrame) -> DataFrame:
    """Hash-partition each ``family`` (same ``leader`` and ``crowd``) into numbered blocks."""
    with_totals = with_group_totals(
        rows.withColumn("family", F.shiftright(F.xxhash64("leader", "crowd"), 1)),
        ["family"],
        ["doc_id"],
        n_rows=(F.sum, F.lit(1)),
        n_cells=(F.sum, "n_shingles"),
    )
    n_blocks = F.ceil(
        F.greatest(F.col("n_rows") / BLOCK_ROWS, F.col("n_cells") / BLOCK_CELLS)
    )
    block_id = F.col("family") + F.pmod(F.xxhash64("family", "doc_id"), n_blocks)
    blocks = with_totals.groupBy(
        "family", "n_rows", "crowd", block_id.alias("block")
    ).agg(
        F.collect_list(F.struct("doc_id", "n_shingles", "copies", "columns")).alias(
            "members"
        ),
        F.array_distinct(F.flatten(F.collect_list("prefix"))).alias("prefix"),
        F.min("n_shingles").alias("least"),
        F.max("n_shingles").alias("most"),
    )
    return materialise(blocks, "matrix-blocks")


def _candidate_pairs(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Return block pairs that pass the prefix and size filters, excluding same-cluster pairs."""
    side = F.struct(
        F.isnull("crowd").alias("alone"), F.coalesce("crowd", "block").alias("id")
    )
    postings = blocks.select(
        F.explode("prefix").alias("column"),
        side.alias("side"),
        "block",
        "least",
        "most",
    )
    other_postings = postings.toDF(
        "column", "other_side", "partner", "other_least", "other_most"
    )
    size_filter = 100 * F.least("most", "other_most") >= min_percent * F.greatest(
        "least", "other_least"
    )
    other_sides = other_postings.select("column", "other_side").distinct()
    return (
        salted_join(postings, other_sides, "column", ["block"])
        .filter(F.col("side") < F.col("other_side"))
        .join(other_postings, ["column", "other_side"])
        .filter(size_filter)
        .select("block", "partner")
        .distinct()
    )


def _multiply_blocks(
    blocks: DataFrame, pairs: DataFrame, min_percent: int
) -> DataFrame:
    """Multiply each block pair, and self-multiply blocks not already known to be connected."""
    members = blocks.select("block", "members")
    between = pairs.join(members, "block").join(
        members.toDF("partner", "partners"), "partner"
    )
    within = blocks.filter(F.col("crowd").isNull() & (F.size("members") > 1)).select(
        "members"
    )
    operands = between.select("members", "partners").unionByName(
        within, allowMissingColumns=True
    )
    return operands.mapInArrow(partial(multiply, min_percent), LINKS_SCHEMA)


def _split_blocks_by_cluster(canonical_rows: DataFrame, min_percent: int) -> DataFrame:
    """Split rows into blocks, giving each large connected cluster (``crowd``) its own blocks.

    The blocks of a large ``family`` are multiplied along a binary tree, which takes linear time and
    connects almost all near-duplicates. Blocks in the same cluster then need no further comparison.
    """
    blocks = _split_into_blocks(canonical_rows)
    large_families = blocks.filter(F.col("n_rows") > 4 * BLOCK_ROWS)
    if large_families.isEmpty():
        return blocks
    parent = F.col("family") + F.shiftright(F.col("block") - F.col("family"), 1)
    tree = large_families.filter(F.col("block") != F.col("family")).select(
        "block", parent.alias("partner")
    )
    components = connected_components(
        _multiply_blocks(large_families, tree, min_percent)
    ).toDF("doc_id", "crowd")
    clusters = with_group_totals(
        components, ["crowd"], ["doc_id"], size=(F.sum, F.lit(1))
    )
    clusters = materialise(
        clusters.filter(F.col("size") >= BLOCK_ROWS).drop("size"), "crowds"
    )
    return _split_into_blocks(
        canonical_rows.drop("crowd").join(clusters, "doc_id", "left")
    )


def _propagate_to_duplicates(
    rows: DataFrame, copies: DataFrame, canonical_results: DataFrame
) -> DataFrame:
    """Join canonical results to their duplicates. An unlinked document is its own component."""
    results = salted_join(
        copies,
        canonical_results.withColumnRenamed("doc_id", "original"),
        "original",
        ["doc_id"],
        "left",
    )
    return (
        rows.select("doc_id", "n_shingles")
        .join(results, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "original", "doc_id"))
    )


def _build_incidence_matrix(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "the width must be positive, and the threshold from 1 to 100 percent"
        )
    return materialise(
        incidence_rows(deduplicate_by_id(docs), width, min_percent), "matrix-rows"
    )


def jaccard_join(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each document's n_shingles, component_id (its component's smallest id) and n_links.

    Two documents are linked if their Jaccard similarity is at least ``min_percent`` percent.
    Counting the links in a group of distinct near-duplicates is quadratic in the group size,
    although the work is distributed. `near_duplicate_groups` avoids that cost.
    """
    rows = _build_incidence_matrix(docs, width, min_percent)
    copies, canonical_rows = _deduplicate_shingle_sets(rows)
    blocks = _split_into_blocks(canonical_rows)
    links = _multiply_blocks(blocks, _candidate_pairs(blocks, min_percent), min_percent)
    links = materialise(links, "block-links")
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    results = _propagate_to_duplicates(
        rows, copies, link_counts.join(connected_components(links), "doc_id", "left")
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return results.select(
        "doc_id", "n_shingles", "component_id", n_links.alias("n_links")
    )


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Like `jaccard_join`, but omit n_links so that redundant links can be skipped."""
    rows = _build_incidence_matrix(docs, width, min_percent)
    copies, canonical_rows = _deduplicate_shingle_sets(rows)
    blocks = _split_blocks_by_cluster(canonical_rows, min_percent)
    links = _multiply_blocks(blocks, _candidate_pairs(blocks, min_percent), min_percent)
    cluster_links = blocks.filter(F.isnotnull("crowd")).select(
        F.explode("members.doc_id"), "crowd"
    )
    links = links.select("doc_id", "other").union(cluster_links)
    results = _propagate_to_duplicates(rows, copies, connected_components(links))
    return results.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    unedited: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Line deduplication strips a near-duplicate down to the lines that differ. Pass the corpus from
    before such an edit as ``unedited`` to also link documents whose unedited texts match.
    """

    def find_duplicates(texts: DataFrame) -> DataFrame:
        groups = near_duplicate_groups(texts, width, min_percent).select(
            "doc_id", "component_id"
        )
        return groups.filter(F.col("doc_id") != F.col("component_id"))

    if unedited is None:
        return exclude_documents(docs, find_duplicates(docs))
    removed_ids = unedited.select("doc_id").subtract(docs.select("doc_id"))
    links = find_duplicates(exclude_documents(unedited, removed_ids)).union(
        find_duplicates(docs)
    )
    groups = connected_components(links.toDF("doc_id", "other"))
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )
