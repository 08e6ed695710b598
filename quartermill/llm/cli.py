"""Run a corpus operator on a Parquet table of documents and write to a new directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quartermill.llm import (
    byte_bpe,
    decontamination,
    fill_in_middle,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    model_tables,
    quality_classifier,
    quality_rules,
    source_divergence,
    substring_dedup,
    token_files,
    toxicity,
)
from quartermill.session import build_session


def fit_languages(docs: DataFrame, output: str) -> None:
    """Train and save a language identification model using the text and lang columns."""
    model = language_id.fit_language_model(docs)
    model_tables.save_language_model(docs.sparkSession, model, output)


def identify_languages(docs: DataFrame, output: str, model: str) -> None:
    """Predict each document's language with a saved model."""
    language_model = model_tables.load_language_model(docs.sparkSession, model)
    language_id.identify_languages(docs, language_model).write.parquet(output)


def fit_toxicity(docs: DataFrame, output: str, labels: str) -> None:
    """Train and save a toxicity model using labelled documents."""
    spark = docs.sparkSession
    model = toxicity.fit_toxicity_model(docs, spark.read.parquet(labels))
    model_tables.save_toxicity_model(spark, model, output)


def score_toxicity(docs: DataFrame, output: str, model: str) -> None:
    """Score each document's toxicity with a saved model."""
    toxicity_model = model_tables.load_toxicity_model(docs.sparkSession, model)
    toxicity.score_toxicity(docs, toxicity_model).write.parquet(output)


def fit_quality(docs: DataFrame, output: str, labels: str) -> None:
    """Embed quality-labelled documents in a latent space and save the model."""
    spark = docs.sparkSession
    model = quality_classifier.fit_quality_model(docs, spark.read.parquet(labels))
    model_tables.save_quality_model(spark, model, output)


def score_quality(docs: DataFrame, output: str, model: str) -> None:
    """Score each document's quality from its nearest neighbours in a saved model."""
    quality_model = model_tables.load_quality_model(docs.sparkSession, model)
    quality_classifier.score_quality(docs, quality_model).write.parquet(output)


def clean_lines(docs: DataFrame, output: str) -> None:
    """Remove non-prose lines and evaluate each document based on the removed content."""
    quality_rules.clean_lines(docs).write.parquet(output)


def scan_licenses(docs: DataFrame, output: str) -> None:
    """Detect each file's declared or inherited licence. Requires a path column."""
    licenses.scan_licenses(docs).write.parquet(output)


def decontaminate(docs: DataFrame, output: str, benchmark: str) -> None:
    """Drop documents that match a benchmark item."""
    matches = decontamination.benchmark_matches(
        docs, docs.sparkSession.read.parquet(benchmark)
    )
    decontamination.drop_contaminated(docs, matches).write.parquet(output)


def drop_near_duplicates(docs: DataFrame, output: str) -> None:
    """Keep one document per cluster of near duplicates."""
    jaccard_join.drop_near_duplicates(docs).write.parquet(output)


def drop_repeated_lines(docs: DataFrame, output: str) -> None:
    """Deduplicate repeated runs of lines, keeping the first occurrence."""
    line_dedup.drop_repeated_lines(docs, line_dedup.repeated_runs(docs)).write.parquet(
        output
    )


def remove_repeats(docs: DataFrame, output: str) -> None:
    """Remove long substrings that occur more than once."""
    substring_dedup.remove_repeats(docs).write.parquet(output)


def audit_sources(docs: DataFrame, output: str) -> None:
    """Compare word distributions across sources per language. Requires lang and source columns."""
    source_divergence.audit_sources(docs).write.parquet(output)


def move_middles(docs: DataFrame, output: str) -> None:
    """Apply the fill-in-the-middle training transform to about half of the documents."""
    fill_in_middle.fill_in_middle(docs).write.parquet(output)


def encode(docs: DataFrame, output: str) -> None:
    """Encode each document as byte-level BPE token ids."""
    byte_bpe.encode(docs).write.parquet(output)


def write_tokens(docs: DataFrame, output: str, end_id: int) -> None:
    """Write the corpus as compressed files of token ids."""
    token_files.write_token_files(docs, output, end_id)


_OPTIONS = {
    "--model": {"help": "folder of a stored model"},
    "--labels": {"help": "Parquet table of doc_id and toxic or quality"},
    "--benchmark": {"help": "Parquet table of item_id and text"},
    "--end-id": {"help": "token id that ends each document", "type": int},
}
COMMANDS: dict[Callable[..., None], list[str]] = {
    fit_languages: [],
    identify_languages: ["--model"],
    fit_toxicity: ["--labels"],
    score_toxicity: ["--model"],
    fit_quality: ["--labels"],
    score_quality: ["--model"],
    clean_lines: [],
    scan_licenses: [],
    decontaminate: ["--benchmark"],
    drop_near_duplicates: [],
    drop_repeated_lines: [],
    remove_repeats: [],
    audit_sources: [],
    move_middles: [],
    encode: [],
    write_tokens: ["--end-id"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m quartermill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("documents", help="Parquet table of doc_id and text")
        subparser.add_argument("output", help="new folder for the result")
        for option in options:
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    documents_path = options.pop("documents")
    job(build_session().read.parquet(documents_path), **options)
