"""Tests that folder tables tolerate retried and interrupted writes and only delete files they created."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, raise_error, timestamp_seconds

from pulseweave import schemas
from pulseweave.sinks.folders import (
    DatePartitionedTable,
    VersionedTable,
    read_folder,
    read_newest,
    overwrite_partitioned_by_date,
    stream_folder,
)
from pulseweave.sources.filesystem import OwnedFolder
from pulseweave.sources.layout import LayoutError
from pulseweave.sources.topic import FolderTopic
from pulseweave.sources.workspace import get_shared_root, materialize, staging
from pulseweave.streaming.runner import start_foreach_batch, start_file_sink
from tests.builders import add_file, at, make_df, messages
from tests.compare import assert_rows

SCHEMA = schemas.build_schema(name=schemas.STRING, window_start=schemas.TIMESTAMP)
DAY_S = 86_400


def make_windows_df(spark, *rows):
    return make_df(
        spark,
        SCHEMA,
        [{"name": name, "window_start": at(seconds)} for name, seconds in rows],
    )


def assert_window_rows(df, *expected):
    assert_rows(
        df.select(*SCHEMA.names), [(name, at(seconds)) for name, seconds in expected]
    )


def test_append_deduplicates_by_key_and_partitions_by_utc_date(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA, SCHEMA.names)
    table.append(make_windows_df(spark, ("a", -1), (None, 0)), 2)
    table.append(
        make_windows_df(spark, ("a", -1), (None, 0), ("b", 0), ("a", DAY_S)), 4
    )
    assert_window_rows(table.read(), ("a", -1), (None, 0), ("b", 0), ("a", DAY_S))
    assert_window_rows(
        table.read_dates(["2026-02-28", "2026-03-02"]), ("a", -1), ("a", DAY_S)
    )


def test_large_append_limits_output_file_count(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA, ["name"])
    num_rows = 300_000
    num_days = 10
    window_start = timestamp_seconds(col("id") % num_days * DAY_S).alias("window_start")
    table.append(
        spark.range(num_rows).select(
            col("id").cast("string").alias("name"), window_start
        ),
        num_rows,
    )
    assert table.read().count() == num_rows
    assert len(table.read().inputFiles()) <= num_days + 2


def test_read_newest_avoids_full_table_scan(spark, tmp_path):
    history = [("a", day * DAY_S) for day in range(10)]
    DatePartitionedTable(spark, str(tmp_path), SCHEMA, SCHEMA.names).append(
        make_windows_df(spark, *history), len(history)
    )
    assert_window_rows(
        read_newest(spark, str(tmp_path), SCHEMA, at_least=3), *history[-4:]
    )
    assert_window_rows(read_newest(spark, str(tmp_path), SCHEMA, at_least=99), *history)


def test_missing_or_empty_folder_reads_as_empty_dataframe(spark, tmp_path):
    assert read_folder(spark, str(tmp_path), SCHEMA).isEmpty()
    assert read_newest(spark, str(tmp_path / "absent"), SCHEMA, at_least=1).isEmpty()


def test_upserts_replace_by_key_and_are_periodically_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(make_windows_df(spark, ("kept", 0), (None, 0)))
    for second in range(1, 19):
        table.upsert(make_windows_df(spark, (None, second)))
    assert len(table.live_versions()) == 2
    assert_window_rows(
        read_folder(spark, str(tmp_path), SCHEMA, ["name"]), ("kept", 0), (None, 18)
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_windows_df(spark, ("old", 0)))
    with pytest.raises(PySparkException, match="out of disk"):
        table.replace(
            table.read().withColumn("name", raise_error("out of disk").cast("string"))
        )
    assert_window_rows(table.read(), ("old", 0))
    table.replace(make_windows_df(spark, ("new", 0)))
    assert_window_rows(table.read(), ("new", 0))


def test_writer_deletes_only_its_own_stale_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(
        make_windows_df(spark, ("earlier run", 0))
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for second in range(3):
        table.replace(make_windows_df(spark, ("this run", second)))
    assert sorted(
        int(version.name.partition("-")[0]) for version in tmp_path.iterdir()
    ) == [1, 3, 4]


def test_overwritten_table_accepts_appends_and_readers_see_only_current_version(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    job_dir = str(tmp_path / "job")
    versioned_table = VersionedTable(spark, path, SCHEMA)
    partitioned_table = DatePartitionedTable(spark, path, SCHEMA, ["name"])
    for name in ("old", "new"):
        overwrite_partitioned_by_date(
            versioned_table, make_windows_df(spark, (name, 0))
        )
    partitioned_table.append(make_windows_df(spark, ("new", 0), ("added", DAY_S)), 2)
    streamed_df = start_file_sink(
        stream_folder(spark, path, SCHEMA, job_dir), job_dir, None
    ).finish()
    for df in (
        streamed_df,
        partitioned_table.read(),
        read_folder(spark, path, SCHEMA),
        read_newest(spark, path, SCHEMA, 2),
    ):
        assert_window_rows(df, ("new", 0), ("added", DAY_S))

    overwrite_partitioned_by_date(versioned_table, make_windows_df(spark, ("newer", 0)))
    with pytest.raises(LayoutError, match="was replaced"):
        stream_folder(spark, path, SCHEMA, job_dir)


def test_only_topic_streams_ignore_missing_files(spark, tmp_path):
    def read_with_file_deleted_mid_batch(name, open_stream):
        folder, keys = tmp_path / name, []
        folder.mkdir()
        # A stream that starts on an empty folder is not shuffled, so its files are read only inside the handler.
        stream_df = open_stream(str(folder))
        add_file(folder, schemas.MESSAGE, messages([b"{}"], key="lost"))
        [file_to_delete] = folder.iterdir()
        add_file(folder, schemas.MESSAGE, messages([b"{}"], key="kept"))

        def process_batch(batch):
            file_to_delete.unlink()
            keys.extend(row.msg_key for row in batch.rows.collect())

        start_foreach_batch(
            stream_df, process_batch, f"{folder}-job", None
        ).awaitTermination()
        return keys

    assert read_with_file_deleted_mid_batch(
        "topic", lambda path: FolderTopic(path).stream(spark)
    ) == ["kept"]
    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        read_with_file_deleted_mid_batch(
            "table",
            lambda path: stream_folder(spark, path, schemas.MESSAGE, f"{path}-job"),
        )


def test_rejects_mixed_table_layouts(spark, tmp_path):
    df = make_windows_df(spark, ("a", 0))
    partitioned_path = str(tmp_path / "dated")
    unpartitioned_path = str(tmp_path / "flat")
    DatePartitionedTable(spark, partitioned_path, SCHEMA, ["name"]).append(df, 1)
    with pytest.raises(LayoutError, match="would hide"):
        VersionedTable(spark, partitioned_path, SCHEMA).replace(df)
    df.write.parquet(unpartitioned_path)
    with pytest.raises(LayoutError, match="not divided by date"):
        DatePartitionedTable(spark, unpartitioned_path, SCHEMA, ["name"]).append(df, 1)


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(make_windows_df(spark, ("a", 0)), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_staging_deletes_intermediate_tables_on_exit(spark):
    with staging(spark, "test") as stage:
        files = [
            Path(urlsplit(file).path)
            for file in stage(make_windows_df(spark, ("a", 0))).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
