"""Read workbooks under their original file names, using a manifest that maps paths to ids.

Executors open the paths directly, so no directory listing or file naming convention is needed.
"""

import re
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.storage import qualify_path

MANIFEST_SCHEMA = (
    "path string, file_id bigint, territory_id bigint, release_id bigint, kind string"
)
FILES_PER_TASK = 500


def read_listed_workbooks(manifest: DataFrame) -> DataFrame:
    """Return ``workbook_files``-style rows, with null ``file_bytes`` where a path is not a file.

    Paths are literal and are not URL-decoded. Paths without a scheme use the cluster's default
    filesystem, and relative paths are resolved against the working directory.
    """

    def append_file_bytes(batches):
        filesystems = {}

        def read_bytes(uri):
            root_uri, uri_path = re.fullmatch(
                r"([^/:]+:(?://[^/]*)?)(.*)", uri, re.DOTALL
            ).groups()
            if root_uri not in filesystems:
                filesystems[root_uri] = FileSystem.from_uri(
                    re.sub("^s3[an]:", "s3:", root_uri) + "/"
                )
            filesystem, root_path = filesystems[root_uri]
            path = root_path.rstrip("/") + uri_path
            if filesystem.get_file_info(path).type != FileType.File:
                return None
            with filesystem.open_input_file(path) as file:
                return file.read()

        for batch in batches:
            for index, uri in enumerate(batch["file_name"].to_pylist()):
                file_bytes = pa.array([uri and read_bytes(uri)], pa.binary())
                yield batch.slice(index, 1).append_column("file_bytes", file_bytes)

    spark, path = manifest.sparkSession, F.col("path")
    root, cwd = (
        unquote(qualify_path(spark, location)).removesuffix("/") for location in "/."
    )
    base = (
        F.when(path.rlike("^[^/:]+:/"), "")
        .when(path.startswith("/"), root)
        .otherwise(f"{cwd}/")
    )
    files_df = manifest.select(
        "file_id",
        "territory_id",
        "release_id",
        "kind",
        F.concat(base, path).alias("file_name"),
    ).distinct()
    num_partitions = max(
        manifest.count() // FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = f"{files_df.schema.toDDL()}, file_bytes binary"
    return files_df.repartition(num_partitions).mapInArrow(append_file_bytes, schema)
