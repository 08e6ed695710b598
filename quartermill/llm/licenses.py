"""Licence detection for a file tree, using only built-in Spark functions.

Licence files, headers and notices are matched to templates by cosine similarity of sparse TF-IDF
vectors. Each distinct passage is scored once. A file that declares no licence inherits one from
the nearest ancestor directory that contains a licence file.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.llm.corpus import fingerprint, deduplicate_by_id, sanitise_text
from quartermill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from quartermill.llm.shuffles import (
    broadcast_if_small,
    materialise,
    choose_num_partitions,
    salted_join,
)

MIN_SIMILARITY = 0.7
# Stricter for licence files: they cover a whole subtree, and added terms make a different licence.
MIN_FILE_SIMILARITY = 0.8
# Assigned to a licence file that matches no template. It still overrides ancestor licences.
UNRECOGNISED = "NOASSERTION"
# Minimum fraction of a licence file a passage must cover to classify it. The title is exempt.
MIN_SHARE_OF_FILE = 0.25
# Templates with at least this many words contain licence terms rather than just a name. Their first
# and last words serve as boundary patterns.
MIN_WORDS_OF_TERMS = 60
EDGE_WORDS = 5
CHARS_PER_TASK = 2 << 20

# Licence families that commonly appear in file names, e.g. MIT-LICENSE or LICENSE.APACHE2.
_FAMILY = r"(apache|bsd|cc0|[al]?gpl|isc|mit|mpl|psf|zlib)([-_]?v?\d+(\.\d+)*)?"
LICENSE_FILE = (
    rf"(?i)^({_FAMILY}[-_])?((un)?licen[sc]e|copying\d?)([-_][\w-]+(\.\d+)*|\.{_FAMILY})?"
    r"(\.(lesser|lib))?(\.(txt|md|rst))?$"
)
LEGAL_WORD = r"(?i)licen[sc]|copyright|rights reserved|warrant|released (under|into)"
WORD_SEPARATOR = r"[\W_]++"
END_OF_TERMS = WORD_SEPARATOR.join("end of terms and conditions".split())
PARAGRAPH_BREAK = r"\n\s*\n"
CLAUSE_BREAK = r"(?<=\.) +(?=[A-Z])| (?=(?:licen[sc]ed|released) under)"
HEADER_COMMENT = (
    r"(?s)\A\s*+(/\*.*?\*/|<!--.*?-->|(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++)"
)

_IDENTIFIER = r"\(*+\w++(?:[.-]\w++)*+\+?\)*+"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*+({_IDENTIFIER}(?: +(?:AND|OR|WITH) +{_IDENTIFIER})*+)"


def _build_boundary_patterns(
    templates: Sequence[Template],
) -> dict[tuple[str, str], int]:
    """Map the (start, end) patterns of each licence's terms to the maximum template length."""
    texts = sorted(
        (Template(*template).text.lower() for template in templates), key=len
    )
    return {
        (
            WORD_SEPARATOR.join(words[:EDGE_WORDS]),
            WORD_SEPARATOR.join(words[-EDGE_WORDS:]),
        ): len(text)
        for text in texts
        if len(words := re.findall(r"[a-z\d]+", text)) >= MIN_WORDS_OF_TERMS
    }


def _extract_first_license(text: Column, templates: Sequence[Template]) -> Column:
    """Return the text up to the end of its first licence, or "" if no other copyright follows."""
    end_patterns = sorted(
        {END_OF_TERMS, *(end for _, end in _build_boundary_patterns(templates))}
    )
    return F.regexp_extract(
        text, rf"(?is)\A((?>.*?\W(?:{'|'.join(end_patterns)}))).*?copyright", 1
    )


def _extract_embedded_terms(text: Column, templates: Sequence[Template]) -> Column:
    """Extract spans that match a template's boundary patterns, up to twice its length."""
    boundaries = _build_boundary_patterns(templates).items()
    pattern = "|".join(
        f"{start}.{{0,{2 * length}}}?{end}" for (start, end), length in boundaries
    )
    return F.regexp_extract_all(text, F.lit(rf"(?is)\b(?:{pattern or '(?!)'})"), 0)


def _extract_passages(files: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Extract each file's candidate passages and its SPDX ``tag``.

    Candidates are a licence file's full text, the first licence in a multi-licence file (flagged by
    ``leads``) and the header comment. They also include every paragraph, line and clause with a
    legal keyword, and licence terms embedded in other files along with their warranty disclaimer.
    """

    def filter_legal_parts(parts: Column) -> Column:
        return F.filter(
            parts, lambda part: is_representative(part) & part.rlike(LEGAL_WORD)
        )

    def split_and_filter(parts_col: str, separator: str) -> Column:
        return filter_legal_parts(
            F.flatten(F.transform(parts_col, lambda part: F.split(part, separator)))
        )

    def is_representative(passage: Column) -> Column:
        is_large = F.octet_length(passage) >= MIN_SHARE_OF_FILE * F.col("n_bytes")
        is_leading = passage.isin(F.col("title"), F.col("first_terms"))
        return (passage != "") & (~is_license_file | is_large | is_leading)

    text = F.col("text")
    is_license_file = F.col("is_license_file")
    paragraphs = F.filter(
        F.split(text, PARAGRAPH_BREAK), lambda part: part.rlike(r"\S")
    )
    header = F.regexp_extract(text, HEADER_COMMENT, 1)
    base_passages = F.array(F.when(is_license_file, text), "first_terms", header)
    tag_source = F.coalesce("title", text)
    has_disclaimer = ~is_license_file & F.exists(
        "paragraphs", lambda part: part.rlike("(?i)warrant")
    )
    embedded_terms = F.when(
        has_disclaimer, _extract_embedded_terms(text, templates)
    ).otherwise(F.array())
    passages = F.concat(
        base_passages,
        embedded_terms,
        "paragraphs",
        "lines",
        split_and_filter("lines", CLAUSE_BREAK),
    )
    return (
        files.filter(
            is_license_file | text.rlike(HEADER_COMMENT) | text.rlike(LEGAL_WORD)
        )
        .withColumn("n_bytes", F.octet_length(text))
        .withColumn("title", F.when(is_license_file, F.get(paragraphs, 0)))
        .withColumn(
            "first_terms",
            F.when(is_license_file, _extract_first_license(text, templates)),
        )
        .withColumn("first_digest", fingerprint("first_terms"))
        .withColumn("paragraphs", filter_legal_parts(paragraphs))
        .withColumn(
            "tag", F.nullif(F.regexp_extract(tag_source, SPDX_TAG, 1), F.lit(""))
        )
        .withColumn("lines", split_and_filter("paragraphs", "\n"))
        .withColumn(
            "text", F.explode(F.filter(F.array_distinct(passages), is_representative))
        )
        .withColumn("digest", fingerprint("text"))
        .withColumn("leads", F.equal_null("digest", "first_digest"))
        .select("doc_id", "is_license_file", "tag", "leads", "digest", "text")
    )


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute log-scaled unigram and bigram frequencies for each text."""
    normalised_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalised_text, F.lit(r"\d+(?:\.\d+)?|\p{L}+"), 0)
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return (
        texts.select(*keys, words.alias("words"))
        .select(
            *keys, F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
        )
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _idf(n_templates: int, doc_freq: Column) -> Column:
    return 1 + F.log((1 + n_templates) / (1 + doc_freq))


def _build_postings(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Build an inverted index with each term's IDF and its L2-normalised weight per template."""
    template_array = F.from_json(
        F.lit(json.dumps([Template(*template)._asdict() for template in templates])),
        "array<struct<license string, text string, keywords array<string>>>",
    )
    indexed = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "it")
    )
    template_window = Window.partitionBy("template")
    weight = F.col("tf") * F.col("idf")
    posting = F.struct("template", "license", "weight", "is_keyword", "n_keywords")
    return (
        _term_frequencies(
            indexed.select("template", "it.*"), ["template", "license", "keywords"]
        )
        .withColumn(
            "idf", _idf(len(templates), F.count("*").over(Window.partitionBy("term")))
        )
        .withColumn("is_keyword", F.array_contains("keywords", F.col("term")))
        .withColumns(
            {
                "weight": weight / F.sqrt(F.sum(weight**2).over(template_window)),
                "n_keywords": F.count_if("is_keyword").over(template_window),
            }
        )
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("postings"))
    )


def _nearest_templates(
    passages: DataFrame, templates: Sequence[Template], min_similarity: float
) -> DataFrame:
    """Return the best template match for each distinct passage that reaches ``min_similarity``.

    Out-of-vocabulary unigrams add to a passage's norm. Such bigrams do not, or one word would count
    three times. The in-vocabulary norm divided by the full norm is an upper bound on cosine
    similarity, so ordinary prose is pruned before it is scored against any template.
    """
    postings = _build_postings(passages.sparkSession, templates)
    postings = broadcast_if_small(materialise(postings, "license-terms"), "postings")
    distinct = materialise(
        passages.select("digest", "text").distinct(), "distinct-passages"
    )
    n_chars = distinct.agg(F.sum(F.length("text"))).first()[0] or 0
    repartitioned = distinct.repartition(
        choose_num_partitions(distinct, n_chars, CHARS_PER_TASK), "digest"
    )

    oov_idf = F.when(F.col("term").contains(" "), 0).otherwise(
        _idf(len(templates), F.lit(0))
    )
    weight = F.col("tf") * F.coalesce("idf", oov_idf)
    in_vocab = F.isnotnull("idf")
    candidates = (
        _term_frequencies(repartitioned, ["digest"])
        .join(postings.drop("postings"), "term", "left")
        .groupBy("digest")
        .agg(
            F.sqrt(F.sum(weight**2)).alias("length"),
            F.sqrt(F.sum(F.when(in_vocab, weight**2))).alias("known_length"),
            F.collect_list(
                F.when(in_vocab, F.struct("term", weight.alias("own")))
            ).alias("known"),
        )
        .filter(F.round(F.col("known_length") / F.col("length"), 4) >= min_similarity)
    )
    match = F.struct(
        "evidence", (-F.col("template")).alias("precedence"), "license", "similarity"
    )
    return (
        candidates.select("digest", "length", F.inline("known"))
        .join(postings, "term")
        .select("digest", "length", "own", F.inline("postings"))
        .groupBy("digest", "length", "template", "license", "n_keywords")
        .agg(
            F.round(F.sum(F.col("own") * F.col("weight")), 6).alias("evidence"),
            F.count_if("is_keyword").alias("n_found"),
        )
        .withColumn("similarity", F.round(F.col("evidence") / F.col("length"), 4))
        .filter(
            (F.col("similarity") >= min_similarity)
            & (F.col("n_found") == F.col("n_keywords"))
        )
        .groupBy("digest")
        .agg(F.max(match).alias("match"))
    )


def _detect_declared_licenses(
    files: DataFrame, templates: Sequence[Template], min_similarity: float
) -> DataFrame:
    """Return license and similarity for files that declare a licence or reserve all rights."""
    passages = materialise(_extract_passages(files, templates), "passages")
    matches = materialise(
        _nearest_templates(passages, templates, min_similarity), "matches"
    )
    match = F.col("match")
    is_license_file = F.col("is_license_file")
    grants_rights = match.license != ALL_RIGHTS_RESERVED
    rank_key = F.struct(grants_rights, F.when(is_license_file, match.similarity), match)
    use_spdx_tag = F.isnotnull("tag") & ~F.coalesce(
        is_license_file & grants_rights, F.lit(False)
    )
    meets_threshold = ~is_license_file | (match.similarity >= MIN_FILE_SIMILARITY)
    return (
        salted_join(passages.drop("text"), matches, "digest", ["doc_id"], "left")
        .withColumn("match", F.when(meets_threshold, match))
        .filter(match.isNotNull() | F.isnotnull("tag"))
        .groupBy("doc_id", "is_license_file", "tag", match.license)
        .agg(
            F.max_by(match, rank_key).alias("match"), F.bool_or("leads").alias("leads")
        )
        .groupBy("doc_id", "is_license_file", "tag")
        .agg(F.max_by(match, F.struct(grants_rights, "leads", rank_key)).alias("match"))
        .select(
            "doc_id",
            F.when(use_spdx_tag, F.col("tag"))
            .otherwise(match.license)
            .alias("license"),
            F.when(~use_spdx_tag, match.similarity).alias("similarity"),
        )
    )


def _resolve_inherited_licenses(files: DataFrame, declared: DataFrame) -> DataFrame:
    """Resolve each directory to the nearest licence file in that directory or its ancestors."""
    license_info = F.struct(
        (-F.coalesce("similarity", F.lit(0.0))).alias("doubt"),
        "path",
        F.coalesce("license", F.lit(UNRECOGNISED)).alias("license"),
        "similarity",
    )
    licensed_dirs = (
        files.filter("is_license_file")
        .join(declared, "doc_id", "left")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(license_info).alias("grant"))
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    hierarchy = files.select("directory").dropna().distinct()
    hierarchy = hierarchy.select(
        "directory", F.posexplode(ancestors).alias("depth", "ancestor")
    )
    return (
        salted_join(hierarchy, licensed_dirs, "ancestor", ["directory"])
        .groupBy("directory")
        .agg(F.max_by("grant", "depth").alias("grant"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return license, origin, similarity and license_path for each file (doc_id, path, text).

    A licence file is classified by the best match on its full text, its title or a large passage.
    If it also lists the licences of bundled works, the first licence is used. Other files use, in
    order of precedence: the SPDX tag (unvalidated, with null similarity), the notice with the most
    matching text, or the inherited licence. "All rights reserved" applies only if no licence is
    declared or inherited. ``origin`` is ``own``, ``inherited`` or ``none``; for ``none`` the other
    three columns are null.

    Ties between templates go to the first. Licence files in the same directory are ranked by
    similarity, then path. A file with null or empty text can only inherit, and one with a null path
    cannot inherit. Texts are never truncated. Rows with a null id are dropped and the rest are
    deduplicated (see `deduplicate_by_id`). Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    filename = F.coalesce(F.try_element_at(path_parts, F.lit(-1)), F.lit(""))
    files = deduplicate_by_id(files.select("doc_id", "path", "text")).select(
        "doc_id",
        "path",
        sanitise_text().alias("text"),
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        filename.rlike(LICENSE_FILE).alias("is_license_file"),
    )
    declared = materialise(
        _detect_declared_licenses(files, templates, min_similarity), "own-licenses"
    )
    files = files.drop("text")
    with_inherited = salted_join(
        files,
        _resolve_inherited_licenses(files, declared),
        "directory",
        ["doc_id"],
        "left",
    )
    has_inherited = F.isnotnull("grant")
    use_declared = F.isnotnull("license") & (
        (F.col("license") != ALL_RIGHTS_RESERVED) | ~has_inherited
    )

    def resolve_field(field: str) -> Column:
        return F.when(use_declared, F.col(field)).otherwise(F.col("grant")[field])

    return with_inherited.join(declared, "doc_id", "left").select(
        "doc_id",
        "path",
        resolve_field("license").alias("license"),
        F.when(use_declared, "own")
        .when(has_inherited, "inherited")
        .otherwise("none")
        .alias("origin"),
        resolve_field("similarity").alias("similarity"),
        resolve_field("path").alias("license_path"),
    )
