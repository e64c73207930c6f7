from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from appmarts.scratch import resolve_output_dir, get_shared_dir
from appmarts.sources import exports, files, tables
from appmarts.sources.exports import export
from appmarts.sources.schemas import SchemaMismatch
from appmarts.sources.tables import Table
from appmarts.streaming import keyed_table
from appmarts.streaming.keyed_table import LOG_SCHEMA, KeyedTable
from tests.support.compare import to_sorted_tuples

MONDAY, TUESDAY, WEDNESDAY = (date(2022, 1, day) for day in (3, 4, 5))
EXISTING_ROWS = [(1, MONDAY), (2, MONDAY), (3, TUESDAY), (4, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "id int, day date")


@pytest.fixture
def table(spark, output_dir, rows):
    seeded_table = Table(spark, output_dir, "day")
    seeded_table.replace(rows(*EXISTING_ROWS))
    return seeded_table


def test_replace_preserves_earlier_reads_and_old_files(spark, table, rows):
    old_df, old_dirs = table.read(), table.folders()
    table.replace(rows((9, WEDNESDAY)))
    assert to_sorted_tuples(Table(spark, table.path).read()) == [(9, WEDNESDAY)]
    assert to_sorted_tuples(old_df) == EXISTING_ROWS
    assert table.retired_folders() == old_dirs


def test_replace_days_can_empty_partition_without_rewriting_others(table, rows):
    unaffected_dirs = table.folders([TUESDAY, None])
    table.replace_days(rows(), [MONDAY], reason="test")
    assert table.folders() == unaffected_dirs
    assert (table.last_changed_days(), table.notes) == (
        {str(MONDAY)},
        {"reason": "test"},
    )


@pytest.mark.parametrize("open_files", [None, "2"])
def test_replace_days_without_rebalance_preserves_session_config(
    spark, table, open_files
):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if open_files:
        session.conf.set(config_key, open_files)
    days = [MONDAY, WEDNESDAY, None]
    interleaved_rows = list(enumerate(days * 3, 10))
    single_partition_df = session.createDataFrame(
        interleaved_rows, "id int, day date"
    ).coalesce(1)
    table.replace_days(single_partition_df, days, rebalance=False)

    assert to_sorted_tuples(table.read()) == [(3, TUESDAY), *interleaved_rows]
    assert [
        len(list(Path(directory).glob("*.parquet")))
        for directory in table.folders(days)
    ] == [1] * 3
    assert (table.notes, session.conf.get(config_key, None)) == ({}, open_files)


def test_upsert_moves_and_deletes_rows_and_rewrites_only_affected_partitions(
    table, rows
):
    unaffected_dirs = table.folders([TUESDAY])
    table.upsert(rows((1, WEDNESDAY)), keys=rows((1, None), (4, None)).select("id"))
    assert to_sorted_tuples(table.read()) == [(1, WEDNESDAY), (2, MONDAY), (3, TUESDAY)]
    assert table.folders([TUESDAY]) == unaffected_dirs


def test_repeated_appends_to_partition_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_DAY", 2)
    for row_id in (5, 6):
        table.append(rows((row_id, MONDAY)))
    assert len(table.folders([MONDAY])) == 1
    assert to_sorted_tuples(table.read([MONDAY]), "id") == [(1,), (2,), (5,), (6,)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    failing_df = rows((7, MONDAY)).withColumn(
        "id", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace_days(failing_df, [MONDAY], done=True)
    reopened = Table(spark, table.path)
    assert (to_sorted_tuples(reopened.read()), reopened.notes) == (EXISTING_ROWS, {})


def test_append_rejects_mismatched_schema(table, rows):
    with pytest.raises(SchemaMismatch):
        table.append(rows((5, MONDAY)).withColumn("id", F.lit("five")))


def test_stale_writer_fails_on_commit_conflict(spark, table, rows):
    Table(spark, table.path).append(rows((5, MONDAY)))
    with pytest.raises(FileExistsError):
        table.append(rows((6, MONDAY)))


def test_keyed_table_keeps_latest_row_across_compaction(spark, output_dir, monkeypatch):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_COMPACTION", 2)
    keyed = KeyedTable(
        Table(spark, output_dir, columns=f"id int, n int, {LOG_SCHEMA}"), "id"
    )
    batches = [
        (0, (1, 10, False)),
        (1, (2, 20, False)),
        (1, (2, 99, False)),
        (2, (1, 0, True)),
    ]
    for batch_id, row in batches:
        keyed.upsert(
            spark.createDataFrame([row], "id int, n int, removed boolean"), batch_id
        )
    assert to_sorted_tuples(keyed.read()) == [(2, 20)]
    assert len(keyed.log.folders()) == 1


def test_bucketed_table_reads_only_buckets_of_requested_keys(spark, output_dir):
    log = Table(spark, output_dir, "bucket", f"id bigint, {LOG_SCHEMA}, bucket int")
    keyed = KeyedTable(log, "id")
    keyed.load(spark.range(200))
    matched_df = keyed.read(spark.range(7, 8))
    assert to_sorted_tuples(matched_df) == [(7,)]
    assert len(matched_df.inputFiles()) == 1 < len(log.folders())


def test_erase_retired_deletes_only_writes_from_current_run(table, rows, monkeypatch):
    (previous_run_dir,) = {str(Path(directory).parent) for directory in table.folders()}
    monkeypatch.setattr(files, "_RUN", "another")
    for row_id in (8, 9):
        table.replace(rows((row_id, MONDAY)))
    assert table.erase_retired() == [previous_run_dir]
    assert len(list(Path(previous_run_dir).parent.iterdir())) == 2
    assert to_sorted_tuples(table.read()) == [(9, MONDAY)]


def test_export_keeps_only_last_successful_write_as_plain_parquet(
    spark, output_dir, rows
):
    export(rows(*EXISTING_ROWS), output_dir, "mart", "day")
    export(rows((9, WEDNESDAY), (8, None)), output_dir, "mart", "day")
    failing_df = rows((7, MONDAY)).withColumn(
        "id", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        export(failing_df, output_dir, "mart", "day")
    assert to_sorted_tuples(spark.read.parquet(f"{output_dir}/mart")) == [
        (8, None),
        (9, WEDNESDAY),
    ]
    assert len(list(Path(output_dir).rglob("*.parquet"))) == 2

    export(rows(), output_dir, "mart", "day")
    assert spark.read.parquet(f"{output_dir}/mart").toArrow().to_pydict() == {
        "id": [],
        "day": [],
    }


def test_export_archives_output_from_other_runs(spark, output_dir, rows, monkeypatch):
    export(rows(*EXISTING_ROWS), output_dir, "mart")
    monkeypatch.setattr(exports, "_exported", {})
    assert to_sorted_tuples(export(rows((9, MONDAY)), output_dir, "mart")) == [
        (9, MONDAY)
    ]
    (retired_dir,) = Path(output_dir, "_retired").iterdir()
    assert to_sorted_tuples(spark.read.parquet(str(retired_dir))) == EXISTING_ROWS


def test_export_rejects_existing_table_directory(table, rows):
    with pytest.raises(FileExistsError):
        export(rows(), str(Path(table.path).parent), Path(table.path).name)


def test_scratch_output_uses_configured_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(resolve_output_dir(spark, None)).parent == checkpoint_dir


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(cluster_session)
