"""Corpus table readers and document preprocessing shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.llm.shuffles import broadcast_if_small, materialise
from quartermill.sources.tables import table_path
from quartermill.storage import size_in_bytes

# A table below this size may be a single row group, which only one task can read.
SMALL_TABLE_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``: doc_id, text, lang, source and n_chars."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        size_in_bytes(spark, path) < SMALL_TABLE_BYTES
        and len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(parallelism)
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``: doc_id and the binary (0 or 1) labels quality and toxic."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``benchmark``: item_id and text."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def sanitise_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only doc_id and sanitised text to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitise_text().alias("text")
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the text column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by doc_id, for operators that need a unique key to compare or order documents.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is
    kept. The ids are checked first, so text is shuffled only if duplicates exist.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(sanitise_text(), F.xxhash64(F.to_json(row))))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id` and anti-join ``exclusions`` on doc_id, preserving all columns."""
    ids = broadcast_if_small(
        materialise(exclusions.select("doc_id").distinct(), "unwanted")
    )
    docs = deduplicate_by_id(docs)
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int, seed: int
) -> DataFrame:
    """Return doc_id, text and ``label_col`` for at most ``max_ids`` ids, sampled by id hash.

    Labels other than 0 and 1 are ignored. If an id has several labels, the maximum is used.
    """
    sample = (
        labels.select("doc_id", F.col(label_col).cast("int"))
        .filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_ids)
    )
    return select_texts(docs).join(
        F.broadcast(materialise(sample, f"{label_col}-labels")), "doc_id"
    )


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit digest, wide enough to make collisions unlikely among trillions of texts."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def assign_fold(n_folds: int) -> Column:
    """Assign each doc_id a deterministic fold in ``[0, n_folds)`` for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
