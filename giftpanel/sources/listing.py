"""List and fingerprint input files so that jobs can detect new and changed data."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftpanel.runtime.paths import SharedPath
from giftpanel.schemas import LONG, TEXT, create_empty_df, build_schema

FILE_LISTING_SCHEMA = build_schema(path=TEXT, length=LONG, modified_ms=LONG)


def list_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """Return one metadata row per file at or under ``location`` that matches ``pattern``. No file is opened."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(location)
    )
    return files_df.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified_ms")
    )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a short string that changes when a file is added, removed or rewritten; empty if the path is missing."""
    path = SharedPath(spark, location)
    if not path.exists():
        return ""
    if path.is_file():
        return f"{path.size()} bytes of {path.modified_ms()}"
    n_files, checksum = (
        list_files(spark, location)
        .agg(F.count("*"), F.bit_xor(F.xxhash64("*")))
        .first()
    )
    return f"{n_files} files with checksum {checksum}"


def read_listed_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Read exactly the listed Parquet files. Their paths are collected to the driver, as any scan requires."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for (path,) in files.select("path").collect()
    ]
    spark = files.sparkSession
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )
