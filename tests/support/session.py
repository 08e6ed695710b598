"""Local SparkSession setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from quartermill.session import build_session


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Get or create a small local session, using a DST time zone to expose timestamp shifts."""
    spark = SparkSession.getActiveSession() or build_session(
        {
            "spark.master": "local[*]",
            # Many tiny queries run fastest with a simple garbage collector and small buffers.
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Asuncion",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
