"""Batch and streaming readers for the service's tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulseweave import schemas
from pulseweave.sources.layout import resolve_current_folder


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or recursively read all Parquet files in a folder."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
    lossy: bool = False,
) -> DataFrame:
    """Stream the same files as ``read_files``. Without a file limit, all pending files form one micro-batch.

    A file deleted before it is read fails the stream, unless ``lossy`` is set to ignore missing files.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, ignoreMissingFiles=lossy
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The streaming file source accepts a single file only as a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_files(
        spark,
        resolve_current_folder(spark, table_path(data_dir, name)).path,
        schemas.TABLE_SCHEMAS[name],
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_files(
        spark,
        resolve_current_folder(spark, table_path(data_dir, name)).path,
        schemas.TABLE_SCHEMAS[name],
    )
