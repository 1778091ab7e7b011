"""Tests that table writes are atomic and rewrite only the affected files."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from loanlens.storage.csv_export import ExportFolder, read_csv, write_csv
from loanlens.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    transient_scratch,
)
from loanlens.storage.table import StoredTable
from tests.comparing import assert_same_rows, column


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"SELECT * FROM VALUES {values} AS t(k, month, v)")


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, tmp_path / "a table", partition_by="month")
    stored_table.replace(rows("('a', 1, 10), ('b', 2, 20), ('b', 2, 21), ('c', 2, 30)"))
    return stored_table


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_merge_replaces_all_rows_for_key_without_rewriting_other_partitions(
    table, rows
):
    original_files = table.read([1]).inputFiles()
    table.merge(rows("('b', 2, 22), ('d', 3, 40), ('d', 3, 40)"), "k")
    assert column(table.read(), "v") == [10, 22, 30, 40, 40]
    assert table.read([1]).inputFiles() == original_files


def test_merge_moves_key_to_new_partition(table, rows):
    table.merge(rows("('a', 3, 11)"), "k", withdrawn=rows("('a', 1, 0)"))
    assert column(table.read(), "v") == [11, 20, 21, 30]
    assert table.partitions() == ["2", "3"]


def test_merge_deletes_withdrawn_keys_with_no_replacement(table, rows):
    table.merge(rows("('d', 3, 40)"), "k", withdrawn=rows("('b', 2, 0)"))
    assert column(table.read(), "v") == [10, 30, 40]


def test_schema_evolution_only_adds_columns_and_rejects_type_changes(table, rows):
    table.merge(rows("('c', 2, 31)").withColumnRenamed("v", "w"), "k")
    merged_rows = table.read().filter("k != 'b'").collect()
    assert_same_rows(merged_rows, [("a", 1, 10, None), ("c", 2, None, 31)])
    with pytest.raises(ValueError, match="changed its type"):
        table.append(rows("('e', 4, 'text')"))


def test_append_supersedes_partitions_in_the_same_commit(table, rows):
    table.append(rows("('e', 1, 50)"), {"step": 2}, superseding=[2])
    assert column(table.read(), "v") == [10, 50]
    assert (table.head().version, table.head().notes) == (2, {"step": 2})


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows("('x', 1, 1)").withColumn(
        "v", raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert column(table.read(), "v") == [10, 20, 21, 30]


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows("('z', 9, 90)"))
    assert (snapshot_df.count(), table.read().count()) == (4, 1)


def test_second_concurrent_writer_fails_to_commit(spark, table, rows):
    def commit_competing_write(_):
        table.append(rows("('first', 5, 1)"))

    second_writer = StoredTable(
        spark, table.folder.path, "month", approve=commit_competing_write
    )
    with pytest.raises(FileExistsError):
        second_writer.append(rows("('second', 5, 2)"))
    assert column(table.read([5]), "k") == ["first"]


def test_superseded_folders_are_listed_but_not_deleted(table, rows):
    table.merge(rows("('b', 2, 22)"), "k")
    (folder,) = table.superseded_folders()
    assert folder.endswith("month=2") and os.listdir(folder)
    assert not any(
        Path(folder).parent.name + "/month=2" in f for f in table.read().inputFiles()
    )


def test_compaction_preserves_rows_and_commit_metadata(table, rows):
    table.append(rows("('d', 2, 40)"), {"step": 2})
    table.compact()
    assert column(table.read(), "v") == [10, 20, 21, 30, 40]
    assert column(table.read_delivered(), "v") == [40]
    assert (len(table.head().folders), table.head().notes) == (2, {"step": 2})


def test_compaction_skips_already_compacted_folders(table, rows):
    folder_counts = []
    for value in range(9):
        table.append(rows(f"('k', 7, {value})"))
        table.compact(crowd=3)
        folder_counts.append(
            sum(folder.endswith("=7") for folder in table.head().folders)
        )
    table.compact(crowd=3)
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 3]
    assert len(table.head().folders) == 3 and column(table.read([7]), "v") == list(
        range(9)
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic edge cases for the CSV writer and reader.
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        ",",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
    ]
    texts += ["é確認", "\t", "null", "text"]
    source_df = spark.createDataFrame(
        [(text, text) for text in texts], "text string, again string"
    )
    write_csv(source_df, str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"), source_df.schema)
    assert_same_rows(reloaded_df.collect(), source_df.collect())


def test_export_is_visible_only_after_release_and_previous_version_is_archived(
    spark, tmp_path
):
    export_folder = ExportFolder(spark, tmp_path / "month")
    staging_dirs = [Path(export_folder.new_edition()) for _ in range(2)]
    for i, staging_dir in enumerate(staging_dirs):
        staging_dir.mkdir(parents=True)
        (staging_dir / f"{i}.csv").touch()
    assert not (tmp_path / "month").exists()
    for i, staging_dir in enumerate(staging_dirs):
        export_folder.release(str(staging_dir))
        assert os.listdir(tmp_path / "month") == [f"{i}.csv"]
    assert (tmp_path / "_superseded" / "month" / "000001" / "0.csv").exists()


def test_transient_scratch_cleans_up_only_its_own_files(spark):
    def get_input_dir(rows):
        return Path(urlparse(rows.inputFiles()[0]).path).parent

    persistent_dir = get_input_dir(materialize(spark.range(3)))
    with transient_scratch(spark):
        transient_dir = get_input_dir(materialize(spark.range(3)))
        assert transient_dir.exists()
    assert persistent_dir.exists() and not transient_dir.exists()


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_uses_shared_checkpoint_dir():
    cluster_session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch_folder(cluster_session, "x").startswith("hdfs:///shared/loanlens/x-")


def test_scratch_folder_falls_back_to_local_disk_only_in_local_mode():
    assert scratch_folder(make_stub_session("local[2]", {}), "x").startswith("file:")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(make_stub_session("yarn", {}), "x")
