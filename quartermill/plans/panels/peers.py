"""Peer groups: clusters of provinces with a similar sector mix, across all territories."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.numbers import array_sum
from quartermill.model import PROVINCE_KEY
from quartermill.operators.clustering import Clustering, cluster_profiles
from quartermill.operators.ordered import with_rank
from quartermill.operators.skew import join_summary
from quartermill.sources.reports import SECTOR_BUNDLING, Reports
from quartermill.storage import scratch_folder, stage, write_parquet


def _mean_shares(clustering: Clustering, sectors: DataFrame) -> DataFrame:
    cluster_idx, sector_idx = np.indices(clustering.means.shape, np.int32).reshape(
        2, -1
    )
    centroid_table = pa.table(
        {
            "cluster": cluster_idx,
            "provinces": clustering.members[cluster_idx],
            "entry": sector_idx,
            "mean_share": clustering.means.ravel(),
        }
    )
    centroids = sectors.sparkSession.createDataFrame(centroid_table).join(
        sectors, "entry"
    )
    return centroids.select("cluster", "provinces", "sector", "mean_share")


def province_sector_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster provinces by their sector shares of mean employment.

    ``distance`` measures how far a province is from its cluster centroid. Each cluster's mean share
    per sector is written to ``output_dir/cluster_means``. Any number of sectors is supported.
    """
    bundles = Reports(spark, data_dir).industry_bundles(F.col("employed") > 0)
    levels = stage(
        SECTOR_BUNDLING.aggregate(bundles, PROVINCE_KEY, "employed", level=F.avg),
        "levels",
    )
    sectors = with_rank(levels.select("sector").distinct(), [], "sector", "entry")
    sectors = stage(
        sectors.withColumn("entry", F.col("entry").cast("int") - 1), "sectors"
    )
    profiles = (
        join_summary(levels, sectors, ["sector"], salt_by=F.struct(*PROVINCE_KEY))
        .groupBy(PROVINCE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("entry", "level"))).alias("mix"))
        .withColumn("total", array_sum(F.col("mix.level")))
        .select(
            *PROVINCE_KEY,
            (F.array_max("mix.level") / F.col("total")).alias("top_share"),
            F.col("mix.entry").alias("entries"),
            F.transform("mix.level", lambda level: level / F.col("total")).alias(
                "shares"
            ),
        )
    )
    assignments, clustering = cluster_profiles(profiles, sectors.count(), clusters)
    base_dir = output_dir or scratch_folder(spark, "clusters")
    write_parquet(_mean_shares(clustering, sectors), f"{base_dir}/cluster_means")
    return assignments.drop("entries", "shares")
