"""Checks that the download folder contains all required files for every recording."""

import logging
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat_ws,
    count_if,
    regexp_extract,
    substring_index,
    when,
)

from pulseweave.sources.tables import load_table

log = logging.getLogger(__name__)

# Extensions of a recording's signal, header and annotation files.
EXTENSIONS = ("dat", "hea", "atr")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a download folder in the ``raw_files`` schema without opening files. Empty files have a null timestamp."""
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    non_empty_files = listing.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )
    # The scan skips empty files, but inputFiles() still lists them.
    names = pa.array(
        {unquote(path.rpartition("/")[2]) for path in listing.inputFiles()}, pa.string()
    )
    return (
        spark.createDataFrame(pa.table({"file_name": names}))
        .join(non_empty_files, "file_name", "left")
        .fillna(0)
    )


def check_files(recordings: DataFrame, files: DataFrame) -> DataFrame:
    """Report whether each recording is ``complete``, which files are ``missing``, and existing file sizes in KB."""
    name = col("file_name")
    pattern = rf"(?s)\A(.*)\.(?:{'|'.join(EXTENSIONS)})\z"
    size_kb = bround(col("size_bytes") / 1024, 1)
    sizes = (
        files.filter(name.rlike(pattern))
        .groupBy(regexp_extract(name, pattern, 1).alias("record_name"))
        .agg(
            *[
                F.max(when(name.endswith(f".{ext}"), size_kb)).alias(f"{ext}_kb")
                for ext in EXTENSIONS
            ]
        )
    )
    missing = concat_ws(
        ",", *[when(col(f"{ext}_kb").isNull(), ext) for ext in EXTENSIONS]
    )
    return recordings.join(sizes, "record_name", "left").select(
        "record_id",
        "record_name",
        (missing == "").alias("complete"),
        missing.alias("missing"),
        *[f"{ext}_kb" for ext in EXTENSIONS],
    )


def log_check_results(results: DataFrame) -> tuple[int, int]:
    """Log and return how many recordings passed and failed the check."""
    passed, failed = results.agg(
        count_if("complete"), count_if(~col("complete"))
    ).first()
    log.log(
        logging.WARNING if failed else logging.INFO,
        "%d recordings passed, %d failed",
        passed,
        failed,
    )
    return passed, failed


def verify_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every recording has its signal, header and annotation file, and report their sizes."""
    results = check_files(
        load_table(spark, data_dir, "recordings"),
        load_table(spark, data_dir, "raw_files"),
    )
    log_check_results(results)
    return results
