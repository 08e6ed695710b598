"""Entry points that run each corpus operator on a directory of tables, given (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm import byte_bpe
from quartermill.llm.corpus import (
    assign_fold,
    read_benchmark,
    read_documents,
    read_labels,
)
from quartermill.llm.decontamination import benchmark_matches, flag_contaminated
from quartermill.llm.fill_in_middle import fill_in_middle, restore_text
from quartermill.llm.jaccard_join import near_duplicate_groups
from quartermill.llm.language_id import fit_language_model, identify_languages
from quartermill.llm.line_dedup import delete_runs, repeated_runs
from quartermill.llm.quality_classifier import fit_quality_model, score_quality
from quartermill.llm.quality_rules import clean_lines
from quartermill.llm.source_divergence import audit_sources
from quartermill.llm.substring_dedup import remove_repeats
from quartermill.llm.token_files import read_token_files, write_token_files
from quartermill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from quartermill.storage import scratch_folder

END_ID = 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the quality rules, with the supporting counts."""
    return clean_lines(read_documents(spark, data_dir)).drop("clean_text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item."""
    docs = read_documents(spark, data_dir)
    return flag_contaminated(
        docs, benchmark_matches(docs, read_benchmark(spark, data_dir))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's checksum."""
    output_dir = scratch_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), output_dir, END_ID)
    tokens = read_token_files(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document removal stats."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences, and return texts and removal stats."""
    docs = read_documents(spark, data_dir)
    n_runs = F.size("spans").cast("long").alias("n_runs")
    deduplicated = delete_runs(docs, repeated_runs(docs))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", n_runs, "text")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's BPE ids, token count, and digests of the ids and decoded bytes."""
    return byte_bpe.encode(docs, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("ids")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model, holding out a fifth of the labels."""
    labels = read_labels(spark, data_dir).filter(assign_fold(5) != 0)
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scores = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(4) == 2
    model = fit_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents and hash every output and restored text."""
    digests = {
        "output_sha256": F.sha2("output", 256),
        "restored_sha256": F.sha2(restore_text(), 256),
    }
    return (
        fill_in_middle(read_documents(spark, data_dir))
        .withColumns(digests)
        .drop("output")
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's distances to same-language sources, and its ten most distinctive terms."""
    return audit_sources(read_documents(spark, data_dir))
