import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quartermill.llm.byte_bpe import decode
from quartermill.llm.cli import main
from quartermill.llm.token_files import read_token_files
from tests.llm.support import collect_by_id, column, generate_text

# "grubby" is a placeholder for a toxic word.
TEXTS = [
    *(f"{generate_text(seed, 60)}{' grubby' * (seed < 10)}." for seed in range(40)),
    "Погода сегодня очень хорошая.",
    f"{generate_text(39, 60)}.",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on a small corpus and returns its output directory."""
    ids = list(range(len(TEXTS)))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": TEXTS,
            "lang": ["xx" if text.isascii() else "ru" for text in TEXTS],
            "source": [f"source {doc_id % 2}" for doc_id in ids],
            "path": [f"notes/{doc_id}.txt" for doc_id in ids],
        },
        "labels": {
            "doc_id": ids,
            "toxic": [int("grubby" in text) for text in TEXTS],
            "quality": [int(text.isascii()) for text in TEXTS],
        },
        "benchmark": {"item_id": [1], "text": [generate_text(20, 15)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name)

    def run_command(command, *options):
        main(
            list(
                map(
                    str, [command, tmp_path / "documents", tmp_path / command, *options]
                )
            )
        )
        return str(tmp_path / command)

    return run_command


def read_stored_column(output_dir, name):
    return pq.read_table(output_dir).sort_by("doc_id")[name].to_pylist()


def test_identifies_languages_with_saved_model(run):
    predictions_dir = run("identify-languages", "--model", run("fit-languages"))
    assert read_stored_column(predictions_dir, "lang_pred") == [
        *["xx"] * 40,
        "ru",
        "xx",
    ]


def test_scores_toxicity_with_saved_model(run, tmp_path):
    scores_dir = run(
        "score-toxicity",
        "--model",
        run("fit-toxicity", "--labels", tmp_path / "labels"),
    )
    assert read_stored_column(scores_dir, "predicted") == [1] * 10 + [0] * 32


def test_scores_quality_with_saved_model(run, tmp_path):
    scores_dir = run(
        "score-quality", "--model", run("fit-quality", "--labels", tmp_path / "labels")
    )
    assert read_stored_column(scores_dir, "predicted") == [*[1] * 40, 0, 1]


def test_audits_sources_and_applies_fill_in_the_middle(run):
    audited_sources = pq.read_table(run("audit-sources"))["item"].to_pylist()
    assert sorted(audited_sources) == ["source 0", "source 1"]
    assert set(read_stored_column(run("move-middles"), "form")) == {
        "plain",
        "psm",
        "spm",
    }


def test_filters_remove_duplicate_and_contaminated_text(run, tmp_path):
    for command in ("drop-near-duplicates", "drop-repeated-lines"):
        assert read_stored_column(run(command), "text") == TEXTS[:-1]
    decontaminated_dir = run("decontaminate", "--benchmark", tmp_path / "benchmark")
    assert read_stored_column(decontaminated_dir, "text") == TEXTS[:20] + TEXTS[21:]
    expected = [text.encode() if TEXTS.count(text) == 1 else b"" for text in TEXTS]
    assert read_stored_column(run("remove-repeats"), "kept") == expected


def test_scans_label_every_document_and_do_not_overwrite_output(run):
    assert read_stored_column(run("scan-licenses"), "origin") == ["none"] * len(TEXTS)
    output_dir = run("clean-lines")
    with pytest.raises(AnalysisException, match="already exists"):
        run("clean-lines")
    assert read_stored_column(output_dir, "kept") == [*[True] * 40, False, True]


def test_encode_and_write_tokens_produce_same_tokens(spark, run):
    encoded = collect_by_id(
        spark.read.parquet(run("encode")).withColumn("decoded", decode("ids"))
    )
    file_rows = collect_by_id(
        read_token_files(spark, run("write-tokens", "--end-id", 50_256))
    )
    assert column(encoded, "decoded") == [text.encode() for text in TEXTS]
    unpacked = [memoryview(ids).cast("I").tolist() for ids in column(file_rows, "ids")]
    assert unpacked == [[*ids, 50_256] for ids in column(encoded, "ids")]
