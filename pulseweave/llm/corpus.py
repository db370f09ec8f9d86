"""Shared utilities for corpus operators: table loading, the word pattern and passthrough of extra columns."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from pulseweave.sources.tables import table_path

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
MAX_ID = 2**63 - 1

_NARROW_ROWS_PER_TASK = 1_000_000
_MAX_PARTITIONS = 2**17


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def to_valid_text(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def identity(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build the key that identifies and orders documents: the id (nulls last), then a hash of the text."""
    sort_id = coalesce(col(id_col).cast("long"), lit(MAX_ID))
    return struct(
        sort_id.alias("id"), xxhash64(to_utf8_bytes(text_col)).alias("variant")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def get_partition_count(num_groups: int) -> int:
    """Return one partition per group, capped at the shuffle partition limit. Above the cap, groups share partitions."""
    return min(num_groups, _MAX_PARTITIONS)


def compact_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a narrow DataFrame of about ``row_count`` rows to avoid excess tasks and small files."""
    return df.coalesce(
        max(
            row_count // _NARROW_ROWS_PER_TASK,
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def nest_row(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct so that intermediate columns cannot collide with input columns."""
    return docs.select(struct("*").alias("row"))


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace fields of the same name."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
