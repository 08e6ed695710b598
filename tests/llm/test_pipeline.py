import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from quartermill.llm.byte_bpe import decode
from quartermill.llm.shuffles import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    make_dirty_documents,
)

BENCHMARK_ITEM = generate_text(1000, 20)
FOOTER = "This footer stands under many of the documents."


def write_corpus(corpus_dir, docs, toxic_labels):
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    labels = {
        "doc_id": np.arange(len(toxic_labels)),
        "toxic": np.array(toxic_labels, np.int32),
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # "grubby" is a placeholder for a toxic term.
    toxic = [f"{generate_text(seed, 60)} grubby" for seed in range(10)]
    clean = [f"{generate_text(seed, 60)}\n{FOOTER}" for seed in range(10, 40)]
    texts_to_drop = [
        clean[0],
        f"{generate_text(11, 60)} more",
        f"{generate_text(50, 30)} {BENCHMARK_ITEM}",
    ]
    texts = [
        *toxic,
        *clean,
        *texts_to_drop,
        *EDGE_CASE_TEXTS,
        generate_text(60, 30_000),
    ]
    docs = make_dirty_documents(spark, texts)
    corpus_dir = write_corpus(tmp_path, docs, [1] * 10 + [0] * 30)

    input_dtypes, remaining_ids, dropped_by_stage = (
        docs.dtypes,
        set(range(len(texts))),
        [],
    )
    *filters, (_, tokenise) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialise(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_dtypes
        dropped_by_stage.append(
            sorted(
                remaining_ids - {row.doc_id for row in docs.select("doc_id").collect()}
            )
        )
        remaining_ids -= set(dropped_by_stage[-1])
    assert dropped_by_stage == [list(range(10)), [40], [41], [42]]

    rows = collect_by_id(
        tokenise(spark, docs, corpus_dir).withColumn("decoded", decode("ids"))
    )
    expected = {
        i: (texts[i] or "").removesuffix(f"\n{FOOTER}") for i in remaining_ids
    } | {10: clean[0]}
    assert {doc_id: row["decoded"].decode() for doc_id, row in rows.items()} == expected


def test_drops_near_duplicate_after_shared_lines_are_removed(spark, tmp_path):
    lines = [generate_text(seed, 40) for seed in range(10)]
    near_duplicate = [
        f"{line} edited" if line_no % 2 else line for line_no, line in enumerate(lines)
    ]
    with_quote = [*lines[:5], *(generate_text(seed, 40) for seed in range(20, 25))]
    similar_without_quote = [f"{line} again" for line in with_quote[5:7]] + [
        " ".join(with_quote[7:])
    ]
    texts = map("\n".join, [lines, near_duplicate, with_quote, similar_without_quote])
    docs = documents(spark, texts)
    corpus_dir = write_corpus(tmp_path, docs, [])

    line_deduped_df = materialise(
        corpus_pipeline.deduplicate_lines(spark, docs, corpus_dir), "edited"
    )
    assert collect_by_id(line_deduped_df)[1]["text"] == "\n".join(near_duplicate[1::2])
    assert sorted(
        collect_by_id(
            corpus_pipeline.deduplicate_documents(spark, line_deduped_df, corpus_dir)
        )
    ) == [0, 2]
    # If an earlier stage dropped the first document in a duplicate group, the next one is kept.
    filtered_df = line_deduped_df.filter("doc_id > 0")
    assert sorted(
        collect_by_id(
            corpus_pipeline.deduplicate_documents(spark, filtered_df, corpus_dir)
        )
    ) == [1, 2]


def test_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents(spark, []), [])
    )
    assert encoded_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert encoded_df.collect() == []
