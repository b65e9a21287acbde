"""Tests for Hadoop directories, bronze files, keyed tables and scratch space."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quotelake.sources import keyed_table
from quotelake.sources.bronze import read_bronze, read_lines, read_objects, write_bronze
from quotelake.sources.folders import Folder
from quotelake.sources.keyed_table import KeyedTable
from quotelake.sources.scratch import (
    CHECKPOINT_DIR,
    WorkingTable,
    create_scratch_folder,
    scratch_scope,
)
from tests.snapshots import envelope, lines_table
from tests.support import assert_rows, at, read_data_files, get_physical_plan, table


def test_read_bronze_loads_json_files_recursively(spark, tmp_path):
    bronze = tmp_path / "my lake"
    write_bronze(lines_table(spark, envelope("2024-01-01")), str(bronze))
    (bronze / "spot").mkdir()
    (bronze / "spot" / "a.json").write_text(f"{envelope('2024-01-02')}\n\n[{{}}, {{}}]")
    (bronze / "spot" / "b.json.tmp").write_text(envelope("2024-01-03"))
    timestamps = read_bronze(spark, str(bronze)).select("ingestion_timestamp")
    assert_rows(timestamps, [("2024-01-01",), ("2024-01-02",), (None,)])
    assert not list(bronze.glob("_*"))


def test_schema_inference_includes_undeclared_fields(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"raw_payload": {"bitcoin": {"name": "Bitcoin"}}}'
    )
    names = read_bronze(spark, str(tmp_path), infer=True).select(
        "raw_payload.bitcoin.name"
    )
    assert_rows(names, [("Bitcoin",)])


def test_leading_byte_order_mark_round_trips_on_every_line(spark, tmp_path):
    lines = ["\ufeff" + envelope("2024-01-01")] * 2 + ["\ufeff\ufeff"]
    for n_files in (1, 3):
        write_bronze(
            lines_table(spark, *lines).repartition(n_files), f"{tmp_path}/{n_files}"
        )
        assert_rows(read_lines(spark, f"{tmp_path}/{n_files}"), zip(lines))


def test_read_objects_returns_one_row_per_file_and_collapses_only_valid_json(
    spark, tmp_path
):
    # The malformed file contents are synthetic test data.
    malformed = {"b.json.tmp": "{", "c %.json": '{"source": "fe\ned"}', "d é.json": ""}
    for name, text in {
        "a.json": '\ufeff{\n  "source": "feed"\n}\n',
        **malformed,
    }.items():
        (tmp_path / name).write_text(text)
    objects = read_objects(spark, str(tmp_path)).collect()
    actual = sorted(
        (unquote(Path(row.object_key).name), row.raw_text) for row in objects
    )
    assert actual == [("a.json", '{"source": "feed"}'), *malformed.items()]


@pytest.fixture
def words(spark, tmp_path):
    words_table = KeyedTable(spark, str(tmp_path), "id int, word string", ["id"])
    words_table.replace(
        table(spark, words_table.columns, [(1, "one"), (2, "two"), (3, "three")])
    )
    return words_table


def change(target_table, *rows):
    return table(
        target_table.spark, f"{target_table.columns}, is_deleted boolean", rows
    )


def test_upsert_inserts_updates_and_deletes_without_rewriting_files(words):
    original_files = read_data_files(words.path)
    words.upsert(change(words, (1, None, False), (2, None, True), (4, "four", False)))
    assert_rows(words.read(), [(1, None), (3, "three"), (4, "four")])
    assert_rows(words.read(before=1), [(1, "one"), (2, "two"), (3, "three")])
    assert original_files.items() <= read_data_files(words.path).items()


def test_interrupted_upsert_is_not_visible_and_can_be_retried(words):
    changes_df = change(words, (1, "uno", False))
    with pytest.raises(SparkRuntimeException):
        words.upsert(
            changes_df.repartition(2).withColumn(
                "word", F.raise_error("word").cast("string")
            )
        )
    # Simulate a crash between writing the data files and writing the _SUCCESS marker.
    words.upsert(change(words, (2, "lost", False)))
    next(Path(words.path).rglob("*-changes-*/_SUCCESS")).unlink()
    assert_rows(words.read(), [(1, "one"), (2, "two"), (3, "three")])

    words.upsert(changes_df)
    assert_rows(words.read(), [(1, "uno"), (2, "two"), (3, "three")])


def test_upsert_is_idempotent_per_version(words):
    for word in ("first", "again"):
        words.upsert(change(words, (1, word, False)), version=1)
    assert_rows(words.read_change(1), [(1, "first", False)])
    assert_rows(words.read().filter("id = 1"), [(1, "first")])


def test_changes_are_compacted_into_a_base_that_reads_without_shuffle(words):
    for _ in range(14):
        words.upsert(change(words, (1, "uno", False)))
    words.upsert(change(words, (2, None, True)))
    assert "Exchange" not in get_physical_plan(words.read())
    assert words.superseded_folders() == []

    words.upsert(change(words, (4, "four", False)))
    assert len(words.superseded_folders()) == 16
    for folder in words.superseded_folders():
        (Path(folder) / "_SUCCESS").unlink()
    assert_rows(words.read(), [(1, "uno"), (3, "three"), (4, "four")])


def test_compaction_limits_folders_listed_read_and_retained(words, monkeypatch):
    monkeypatch.setattr(keyed_table, "_FOLD_AFTER_CHANGES", 3)
    monkeypatch.setattr(keyed_table, "_FOLD_BASE_AFTER_SHARE", 1000)
    words = KeyedTable(
        words.spark, f"{words.path}/long_lived", words.columns, words.key
    )
    expected = {}
    for version in range(53):
        key = version * 5 % 17
        is_deleted = version % 4 == 3
        words.upsert(change(words, (key, str(version), is_deleted)), version)
        expected[key] = None if is_deleted else str(version)
    assert len(list(Path(words.path).rglob("_SUCCESS"))) <= 12

    listed, glob = [], Folder.glob
    monkeypatch.setattr(
        Folder, "glob", lambda *args: listed.extend(matches := glob(*args)) or matches
    )
    df = KeyedTable(words.spark, words.path, words.columns, words.key).read()
    # Three levels have up to 3 subfolders and 3 compacted folders each; the last has 3 changes.
    assert len(listed) <= 3 * 6 + 3
    assert len({Path(file).parent for file in df.inputFiles()}) <= 8
    assert_rows(df, [row for row in expected.items() if row[1]])


def test_failed_compaction_loses_no_data_and_previous_run_files_are_retained(
    words, monkeypatch
):
    original_files = read_data_files(words.path)
    restarted = KeyedTable(words.spark, words.path, words.columns, words.key)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(KeyedTable, "compact", Mock(side_effect=OSError("outage")))
        restarted.upsert(change(words, (15, "15", False)), 15)
    for version in (16, 31, 47, 63):
        restarted.upsert(change(words, (version, str(version), False)), version)
    assert_rows(words.read().select("id"), zip([1, 2, 3, 15, 16, 31, 47, 63]))
    assert original_files.items() <= read_data_files(words.path).items()


def test_day_partitioned_table_reads_only_requested_partitions(spark, tmp_path):
    partitioned = KeyedTable(
        spark, str(tmp_path), "time timestamp", ["time"], day_of="time"
    )
    partitioned.upsert(
        table(
            spark, partitioned.columns, [(at("2024-01-01 23:59"),), (at("2024-01-02"),)]
        )
    )
    second_day = partitioned.read_versions(days={date(2024, 1, 2), date(2024, 1, 9)})
    assert_rows(second_day, [(at("2024-01-02"),)])
    assert len(second_day.inputFiles()) == 1


@pytest.fixture
def diary(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "time timestamp, word string", ["time"], day_of="time"
    )


def test_partitions_written_by_a_single_upsert_are_read_without_shuffle(diary):
    rows = [(at("2024-01-01 23:59"), "one"), (at("2024-01-02"), "two")]
    for row in rows:
        diary.upsert(change(diary, (*row, False)))
    assert "Exchange" not in get_physical_plan(diary.read())
    assert_rows(diary.read(), rows)


def test_overlapping_partitions_keep_latest_row_per_key_with_nulls_deletes_and_empty_upserts(
    diary,
):
    first, second, third, fourth = (at(f"2024-01-0{day}") for day in range(1, 5))
    diary.upsert(change(diary))
    diary.upsert(change(diary))
    assert_rows(diary.read(), [])
    diary.upsert(
        change(diary, *[(time, "old", False) for time in (None, first, second, third)])
    )
    diary.upsert(change(diary, (None, "new", False), (second, None, False)))
    diary.upsert(change(diary, (third, None, True), (fourth, None, True)))
    expected = [(None, "new"), (first, "old"), (second, None)]
    assert_rows(diary.read(), expected)
    assert_rows(diary.read(where=F.col("word") == "new"), [(None, "new")])
    diary.compact()
    assert_rows(diary.read(), expected)


def test_scratch_folders_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    with scratch_scope():
        inner = create_scratch_folder(spark, "inner")
        assert Folder(spark, inner).exists()
    outer = create_scratch_folder(spark, "outer")
    assert inner.startswith(f"file:{spark.conf.get(CHECKPOINT_DIR)}/")
    assert not Folder(spark, inner).exists() and Folder(spark, outer).exists()


def test_working_table_retains_only_latest_version(spark):
    working_table = WorkingTable(spark.range(1))
    folders = []
    for _ in range(3):
        working_table.advance(lambda df: df.selectExpr("id + 1 AS id"))
        folders.append(
            Folder(spark, working_table.rows.inputFiles()[0].rpartition("/")[0])
        )
    assert [folder.exists() for folder in folders] == [False, False, True]
    assert_rows(working_table.rows, [(3,)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        create_scratch_folder(cluster_spark, "step")


def test_preexisting_folder_is_never_removed(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.create_temporary("precious")
    folder.remove_temporary("precious")
    assert (tmp_path / "precious").exists()
