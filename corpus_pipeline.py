"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last preserves its input columns, regardless of their names. Null and empty
texts pass through every stage and produce no token IDs. From the second stage on, rows with a null
doc_id are dropped and the rest are deduplicated by doc_id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quartermill.llm.corpus import read_benchmark, read_documents
from quartermill.llm.decontamination import benchmark_matches, drop_contaminated
from quartermill.llm.jaccard_join import drop_near_duplicates
from quartermill.llm.line_dedup import drop_repeated_lines, repeated_runs
from quartermill.llm.queries import encode_with_digests, toxicity_model
from quartermill.llm.shuffles import materialise
from quartermill.llm.toxicity import drop_toxic
from quartermill.session import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Each row is scored on its full text and dropped if the score is 0.5 or higher. Empty input
    returns an empty DataFrame.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that contain nothing else.

    Every line of a text is considered, and the occurrence with the smallest doc_id is kept. Empty
    input returns an empty DataFrame.
    """
    return drop_repeated_lines(docs, repeated_runs(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates.

    Two input documents are near duplicates if their full texts are similar, either now or in the
    ``documents`` table in ``sf_dir``, before line deduplication removed their shared lines. Empty
    input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs, unedited=read_documents(spark, sf_dir))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Items are matched at any position, regardless of text length. An empty benchmark keeps every
    document, and empty input returns an empty DataFrame.
    """
    return drop_contaminated(
        docs, benchmark_matches(docs, read_benchmark(spark, sf_dir))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded bytes.

    Long texts are encoded in chunks, which does not affect the IDs. Empty input returns an empty
    DataFrame.
    """
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
