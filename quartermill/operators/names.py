"""Match submitted province names against a territory's official list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.model import PROVINCE_KEY


def resolve_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each territory's ``province`` aliases, non-recursively, and add ``is_alias``."""
    lookup = aliases.select(
        "territory_id",
        F.col("alias_name").alias("province"),
        F.col("province").alias("_meant"),
    )
    return (
        df.join(lookup, PROVINCE_KEY, "left")
        .withColumns(
            {
                "province": F.coalesce("_meant", "province"),
                "is_alias": F.isnotnull("_meant"),
            }
        )
        .drop("_meant")
    )


def flag_official(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``is_official``: whether ``province`` is in its territory's official list."""
    lookup = provinces.select(*PROVINCE_KEY, F.lit(True).alias("is_official"))
    return df.join(lookup, PROVINCE_KEY, "left").fillna({"is_official": False})


def filter_official(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Keep the rows whose ``province`` is in its territory's official list."""
    return df.join(provinces, PROVINCE_KEY, "left_semi")


def reconcile_keys(
    actual: DataFrame, expected: DataFrame, keys: list[str]
) -> DataFrame:
    """Compare two tables' keys as multisets and return the keys whose counts differ.

    ``side`` is ``extra`` if a key occurs more often than expected and ``missing`` if less often.
    """
    tagged = actual.select(*keys, F.lit(True).alias("is_found")).unionByName(
        expected.select(*keys, F.lit(False).alias("is_found"))
    )
    count_diff = F.col("found") - F.col("expected")
    return (
        tagged.groupBy(keys)
        .agg(
            F.count_if("is_found").alias("found"),
            F.count_if(~F.col("is_found")).alias("expected"),
        )
        .filter(count_diff != 0)
        .withColumn("side", F.when(count_diff > 0, "extra").otherwise("missing"))
    )
