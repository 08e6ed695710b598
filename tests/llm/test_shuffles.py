import random

from pyspark.sql import functions as F

from quartermill.llm.components import connected_components
from quartermill.llm.corpus import deduplicate_by_id, select_texts
from quartermill.llm.shuffles import merge_spans, salted_join, with_group_totals
from quartermill.session import session_settings
from tests.llm.support import collect_by_id, column, make_dirty_documents


def largest_task_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_skewed_key_is_distributed_across_partitions(spark, many_tasks):
    skewed_df = spark.range(4000).withColumn("key", F.col("id") * (F.col("id") % 2))
    lookup_df = spark.range(10).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = salted_join(skewed_df, lookup_df, "key", ["id"], "left")
        totals_df = with_group_totals(
            skewed_df, ["key"], ["id"], n=(F.sum, F.lit(1)), top=(F.max, "id")
        )
        assert largest_task_share(joined_df) < 0.15
        assert largest_task_share(totals_df) < 0.15
    assert joined_df.agg(F.count("*"), F.sum("value")).first() == (
        4000,
        2000 + 2 + 4 + 6 + 8 + 10,
    )
    assert totals_df.filter("key = 0").select("n", "top").distinct().collect() == [
        (2000, 3998)
    ]


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [(1, 0, 10), (1, 2, 3), (1, 2, 3), (1, 10, 12), (1, 13, 14), (2, 5, 6)]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "doc_id long, start int, stop int")
    )
    assert sorted(merged_df.collect()) == [(1, [(0, 12), (13, 14)]), (2, [(5, 6)])]


def test_deduplicates_by_id_and_preserves_columns(spark):
    docs = make_dirty_documents(spark, [None, "b"])
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert column(collect_by_id(deduplicated_df), "text") == [None, "b"]


def test_invalid_utf8_is_read_as_replacement_character(spark):
    # The byte 0xFF is injected deliberately: it never occurs in valid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert select_texts(docs).select(F.hex("text")).first()[0] == "61EFBFBD"


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "doc_id long, other long")
    )
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(range(101, 200), 100)
    assert sorted(components_df.collect()) == sorted(expected.items())
