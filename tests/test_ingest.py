"""Ingestion tests using synthetic export files, including deliberately malformed records."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from appmarts.ingest.event_shards import SHARDS_PER_COMMIT, ingest_event_shards
from appmarts.ingest.form_sheet import import_form_sheet
from appmarts.plans.events.sessions import sessionize
from appmarts.sources.inputs import validate_inputs
from appmarts.sources.tables import open_table
from tests.support.compare import get_physical_plan, to_sorted_tuples
from tests.support.failures import stop_before_commit
from tests.support.rows import at, entry, event

HEADER = ["contact", "promoter", "your_area", "your_squad", "submitted_at"]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb"]
EDGE_CASE_TEXTS = [
    'a,"b"',
    '"',
    '""',
    " x ",
    " ",
    *LINE_BREAKS,
    "#x",
    "\\",
    'x\\"',
    "я😀",
    "null",
]


def write_shard(export_dir, name, lines):
    (export_dir / name).mkdir(parents=True, exist_ok=True)
    (export_dir / name / "part-0.json").write_text(
        "".join(f"{line}\n" for line in lines)
    )


def to_json_line(row):
    return json.dumps({key: value for key, value in row.items() if key != "event_date"})


def write_sheet(path, rows, header=HEADER, line_end="\n"):
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


def test_events_are_loaded_unchanged_and_bad_lines_are_quarantined(
    spark, tmp_path, output_dir
):
    entries = [
        None,
        entry(None, number=2**62),
        *(entry("text", text) for text in EDGE_CASE_TEXTS),
    ]
    row = event("search", event_params=entries, app_info=None)
    bad_lines = [
        to_json_line(row)[:20],
        to_json_line(row)[:-1],
        to_json_line(row) * 2,
        "{}",
        "[1]",
        "",
    ]
    write_shard(
        tmp_path, "events_20211201", [to_json_line(row), *bad_lines, to_json_line(row)]
    )
    write_shard(tmp_path, "events_20211202", [])
    write_shard(tmp_path, "events_intraday_20211203", [to_json_line(row)])

    assert to_sorted_tuples(ingest_event_shards(spark, str(tmp_path), output_dir)) == [
        (date(2021, 12, 1), 2, len(bad_lines), 1, 2 * len(entries)),
        (date(2021, 12, 2), 0, 0, 0, 0),
    ]
    assert open_table(spark, output_dir, "app_events").read().toArrow().to_pylist() == [
        row,
        row,
    ]
    quarantine_df = open_table(spark, output_dir, "app_events_quarantine").read()
    assert to_sorted_tuples(quarantine_df, "line") == [
        (line,) for line in sorted(bad_lines)
    ]


def test_reloading_shard_overwrites_only_its_date_partition(
    spark, tmp_path, output_dir
):
    for name in ("events_20211201", "events_20211202"):
        write_shard(tmp_path, name, [to_json_line(event("old")), "cut"])
    ingest_event_shards(spark, str(tmp_path), output_dir)
    write_shard(tmp_path, "events_20211202", [to_json_line(event("new"))])
    ingest_event_shards(spark, str(tmp_path), output_dir, shard=date(2021, 12, 2))

    events_df = open_table(spark, output_dir, "app_events").read()
    assert [
        name for _, name in to_sorted_tuples(events_df, "event_date", "event_name")
    ] == ["old", "new"]
    assert open_table(spark, output_dir, "app_events_quarantine").days() == {
        "2021-12-01"
    }


def test_events_are_parsed_once_and_written_without_cache_shuffle_or_sort(
    spark, tmp_path, output_dir, monkeypatch
):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        writes.append((path, get_physical_plan(writer._df), max_writers))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    write_shard(tmp_path, "events_20211201", [to_json_line(event("search")), "cut"])
    summary_df = ingest_event_shards(spark, str(tmp_path), output_dir)
    assert to_sorted_tuples(summary_df, "loaded", "rejected") == [(1, 1)]

    plans = "".join(plan for _, plan, _ in writes)
    assert "InMemoryRelation" not in plans
    assert plans.count("FileScan text") == 1
    [(_, plan, max_writers)] = [
        write for write in writes if "/app_events/_data/" in write[0]
    ]
    assert "Exchange" not in plan
    # A task falls back to sorting its rows once it reaches the concurrent file writer limit.
    assert max_writers > SHARDS_PER_COMMIT


def test_staging_data_is_removed_after_successful_and_interrupted_loads(
    spark, tmp_path, output_dir
):
    write_shard(tmp_path, "events_20211201", [to_json_line(event("old"))])
    ingest_event_shards(spark, str(tmp_path), output_dir)
    write_shard(tmp_path, "events_20211201", [to_json_line(event("new"))])
    with stop_before_commit("app_events"):
        ingest_event_shards(spark, str(tmp_path), output_dir)

    assert {path.name for path in Path(output_dir, "app_events").iterdir()} == {
        "_commits",
        "_data",
    }
    assert to_sorted_tuples(
        open_table(spark, output_dir, "app_events").read(), "event_name"
    ) == [("old",)]


def test_directory_without_shards_does_not_create_empty_table(
    spark, tmp_path, output_dir
):
    assert ingest_event_shards(spark, str(tmp_path / "misspelt"), output_dir).isEmpty()
    assert not open_table(spark, output_dir, "app_events").exists


def test_loaded_events_are_valid_input_for_downstream_jobs(spark, tmp_path, output_dir):
    write_shard(tmp_path, "events_20211201", [to_json_line(event("search"))])
    ingest_event_shards(spark, str(tmp_path), output_dir)
    validate_inputs(spark, output_dir, ["app_events"])
    assert to_sorted_tuples(sessionize(spark, output_dir), "session_id") == [
        ("2021-12-01-d1-1",)
    ]


def test_sheet_import_preserves_special_characters_and_timestamp_precision(
    spark, tmp_path
):
    submitted_at = at(microseconds=1)
    rows = [[text, "", text, text, submitted_at] for text in EDGE_CASE_TEXTS]
    contacts_df = import_form_sheet(spark, write_sheet(tmp_path / "sheet.csv", rows))
    assert to_sorted_tuples(contacts_df, "contact_full", *HEADER[1:]) == [
        (text, None, text, text, submitted_at) for text in sorted(EDGE_CASE_TEXTS)
    ]


def test_sheet_import_normalizes_crlf_line_endings(spark, tmp_path):
    rows = [["0100000001", "Pat", "by the\r\ngate", "Blue", at()]]
    contacts_df = import_form_sheet(
        spark, write_sheet(tmp_path / "sheet.csv", rows, line_end="\r\n")
    )
    assert to_sorted_tuples(contacts_df, "your_area", "submitted_at") == [
        ("by the\ngate", at())
    ]


def test_sheet_import_quarantines_invalid_rows_and_merges_valid_rows(
    spark, tmp_path, output_dir
):
    rows = [
        ["+999100000001", "Pat", "", "", at(hours=1)],
        ["+999100000001", "Pat", "", "", at()],
        ["0100000001", "Sam", "", "", at(minutes=1)],
        ["", "Pat", "", "", at()],
        ["0100000002", "Pat", "", "", ""],
        ["0100000003", "Pat", "", "", "yesterday noon"],
    ]
    contacts_df = import_form_sheet(
        spark, write_sheet(tmp_path / "sheet.csv", rows), output_dir
    )
    merged_rows = to_sorted_tuples(contacts_df, "promoter", "forms", "is_first")
    assert merged_rows == [("Pat", 2, True), ("Sam", 1, False)]
    quarantine_df = open_table(spark, output_dir, "promo_forms_quarantine").read()
    assert to_sorted_tuples(quarantine_df, "reason") == [
        ("no_contact",),
        ("no_time",),
        ("unreadable",),
    ]


def test_sheet_import_rejects_mismatched_header(spark, tmp_path, output_dir):
    swapped_header = [HEADER[1], HEADER[0], *HEADER[2:]]
    sheet_path = write_sheet(
        tmp_path / "sheet.csv", [["Pat", "0100000001", "", "", at()]], swapped_header
    )
    with pytest.raises(Exception, match="header"):
        import_form_sheet(spark, sheet_path, output_dir)
    assert not open_table(spark, output_dir, "promo_contacts").exists
