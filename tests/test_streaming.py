"""Tests that streaming jobs match batch results regardless of arrival order, batching or failures."""

import os
from datetime import date
from pathlib import Path
from random import Random

import pytest

from appmarts.jobs import discover_jobs
from appmarts.sources.inputs import read_input
from appmarts.sources.tables import Table
from appmarts.streaming import base
from appmarts.streaming.customers import stream_first_install, stream_rfm_current
from appmarts.streaming.dashboards import FunnelDashboard
from appmarts.streaming.events import stream_event_dedup
from appmarts.streaming.sessions import (
    Sessions,
    stream_abandoned_carts,
    stream_sessions,
)
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.support.failures import stop_before_commit, unreadable
from tests.support.rows import (
    at,
    change,
    entry,
    event,
    install,
    micros,
    order,
    push,
    write_table,
)

# Job name -> (input streams, last table committed in each micro-batch).
STREAMING_JOBS = {
    "stream_event_dedup": (["app_events"], "events"),
    "stream_sessions": (["app_events"], "sessions"),
    "stream_push_attribution": (["app_events"], "dashboard"),
    "stream_phone_show_bursts": (["app_events"], "alerts"),
    "stream_funnel_weekly": (["shop_events"], "funnel"),
    "stream_abandoned_carts": (["shop_events"], "carts"),
    "stream_rfm_current": (["order_changes"], "buyers"),
    "stream_first_install": (["installs_ios", "installs_android"], "customers"),
    "stream_purchase_order_match": (["order_changes", "shop_events"], "orders"),
}


@pytest.fixture
def feed(spark, tmp_path, output_dir):
    """Return a function that writes rows to new landing files and runs a job to process them."""
    landing_dir = tmp_path / "landing"

    def write_and_process(job, input_dir, options=None, **tables):
        for name, rows in tables.items():
            file_index = len(list(landing_dir.glob(f"{name}/*")))
            write_table(landing_dir / name / f"{file_index}.parquet", name, rows)
        return job(spark, input_dir, output_dir, str(landing_dir), **(options or {}))

    return write_and_process


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_reference_despite_out_of_order_rows_and_failed_batch(
    awkward_dir, feed, name
):
    job, (streams, last_table) = discover_jobs()[name], STREAMING_JOBS[name]
    tables = {stream: make_edge_case_tables(seed=1)[stream] for stream in streams}
    for rows in tables.values():
        Random(5).shuffle(rows)

    feed(job, awkward_dir, **{stream: rows[::2] for stream, rows in tables.items()})
    with stop_before_commit(last_table):
        feed(
            job, awkward_dir, **{stream: rows[1::2] for stream, rows in tables.items()}
        )
    result = feed(job, awkward_dir, **{stream: [] for stream in streams})
    assert_same_rows(result, run_reference_sql(awkward_dir, name))


def test_dedup_keeps_near_duplicate_events(inputs, feed):
    param_a = entry("a", "1")
    param_b = entry("b", "1")
    param_lists = [
        None,
        [],
        [None],
        [entry(None)],
        [{"key": None, "value": None}],
        [entry(None, "")],
    ]
    events = [
        event("search", event_params=params)
        for params in [*param_lists, [param_a, param_b], [param_b, param_a]]
    ]
    feed(stream_event_dedup, inputs(), app_events=events[::2])
    result = feed(stream_event_dedup, inputs(), app_events=events * 2)
    assert to_sorted_tuples(result, "events") == [(len(events),)]


def test_late_event_merges_two_backfilled_sessions(spark, inputs, output_dir, feed):
    input_dir = inputs(
        app_events=[event("view_ad", at()), event("search", at(minutes=31))]
    )
    assert stream_sessions(spark, input_dir, output_dir).count() == 2
    merged_df = feed(
        stream_sessions, input_dir, app_events=[event("search", at(minutes=1))]
    )
    assert to_sorted_tuples(merged_df) == [
        ("d1", micros(at()), micros(at(minutes=31)), 3, 1)
    ]


def test_retried_batch_is_not_double_counted(spark, inputs, output_dir):
    batch_df = spark.read.parquet(
        f"{inputs(app_events=[event('search')])}/app_events.parquet"
    )
    for _ in range(2):
        Sessions(spark, output_dir).apply(batch_df, batch_id=1)
    assert to_sorted_tuples(Sessions(spark, output_dir).result(), "events") == [(1,)]
    with pytest.raises(RuntimeError, match="checkpoint been lost"):
        Sessions(spark, output_dir).apply(batch_df, batch_id=0)


def test_interrupted_replay_processes_each_row_exactly_once(spark, inputs, output_dir):
    input_dir = inputs(app_events=[event("search", at(days=day)) for day in range(3)])
    with stop_before_commit("sessions"):
        stream_sessions(spark, input_dir, output_dir)
    for _ in range(2):
        assert (
            to_sorted_tuples(stream_sessions(spark, input_dir, output_dir), "events")
            == [(1,)] * 3
        )


def test_second_replay_processes_only_new_input_rows(spark, inputs, output_dir):
    for num_copies in (1, 2):
        sessions = stream_sessions(
            spark, inputs(app_events=[event("search")] * num_copies), output_dir
        )
        assert to_sorted_tuples(sessions, "events") == [(num_copies,)]


def test_backlog_is_processed_in_batches_regardless_of_file_age(
    inputs, feed, tmp_path, monkeypatch
):
    feed(stream_sessions, inputs(), app_events=[event("search")])
    for name in ("old", "older"):
        path = tmp_path / "landing" / "app_events" / f"{name}.parquet"
        write_table(path, "app_events", [event("search")])
        os.utime(path, (0, 0))
    monkeypatch.setattr(base, "BATCH_BYTES", 1)
    assert to_sorted_tuples(feed(stream_sessions, inputs()), "events") == [(3,)]
    assert Path(tmp_path, "output/sessions/checkpoint/commits/2").exists()


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("stream_sessions", "events", [21, 21]),
        ("stream_push_attribution", "hits", [20, 20]),
        ("stream_phone_show_bursts", "phone_shows", [20] * 4),
        ("stream_abandoned_carts", "add_timestamp", [micros(at())]),
        ("stream_purchase_order_match", "tracked", [False]),
        ("push_mart_daily_refresh", "phone_hits", [20, 20]),
    ],
)
def test_events_with_nanosecond_timestamps_are_not_dropped(
    spark, inputs, name, column, expected
):
    def make_timestamp_variants(row, delay=0):
        return [
            row | {"event_timestamp": micros(at()) * scale + delay}
            for scale in (1, 1000)
        ]

    _, nanos_purchase = make_timestamp_variants(
        event("purchase", params={"order_id": "o1"})
    )
    input_dir = inputs(
        app_events=make_timestamp_variants(push())
        + make_timestamp_variants(event("phone_show"), delay=1) * 20,
        shop_events=[*make_timestamp_variants(event("add_to_cart")), nanos_purchase],
        order_changes=[change(1, order("o1", state="created"))],
    )
    assert to_sorted_tuples(discover_jobs()[name](spark, input_dir).select(column)) == [
        (value,) for value in expected
    ]


def test_late_event_does_not_read_intermediate_partitions(
    spark, inputs, output_dir, feed
):
    crawler_events = [
        event("search", at(minutes=30 * n), "crawler") for n in range(144)
    ]
    daily_events = [event("search", at(days=day)) for day in range(6)]
    feed(stream_sessions, inputs(), app_events=crawler_events + daily_events)
    intermediate_dirs = Table(spark, f"{output_dir}/sessions/sessions").folders(
        ["2021-12-02", "2021-12-05"]
    )
    with unreadable(intermediate_dirs):
        feed(
            stream_sessions,
            inputs(),
            app_events=[crawler_events[0], daily_events[0], daily_events[-1]],
        )
    sessions = Sessions(spark, output_dir).result()
    assert [count for (count,) in to_sorted_tuples(sessions, "events")] == [
        1,
        1,
        1,
        1,
        2,
        2,
        145,
    ]


def test_order_change_reads_only_affected_user_bucket(spark, inputs, output_dir, feed):
    input_dir = inputs(shop_orders=[order(f"o{n}", f"u{n // 2}") for n in range(60)])
    feed(stream_rfm_current, input_dir, order_changes=[])
    orders_table = Table(spark, f"{output_dir}/rfm_current/orders")
    initial_table = Table(spark, f"{output_dir}/rfm_current/start")
    total_update = change(1, order("o0", "u0", total=50.0))
    user_bucket = str(orders_table.read().filter("user_id = 'u0'").first().bucket)
    with unreadable(
        [
            input_dir,
            *initial_table.folders(),
            *orders_table.folders(orders_table.days() - {user_bucket}),
        ]
    ):
        scores = feed(stream_rfm_current, input_dir, order_changes=[total_update])
    assert to_sorted_tuples(scores.filter("m = '2'"), "user_id", "total") == [
        ("u0", 60.0)
    ]


def test_streaming_funnel_reads_orders_only_at_startup(spark, inputs, output_dir):
    input_dir = inputs(shop_orders=[order("o1")])
    dashboard = FunnelDashboard(
        spark, output_dir, read_input(spark, input_dir, "shop_orders")
    )
    batch_dir = inputs(shop_events=[event("purchase", params={"order_id": "o1"})])
    with unreadable([input_dir]):
        dashboard.apply(read_input(spark, batch_dir, "shop_events"), batch_id=0)
    assert to_sorted_tuples(dashboard.result(), "step", "devices") == [
        ("delivered", 1),
        ("purchase", 1),
    ]


def test_stateful_stream_resumes_when_only_checkpoint_commit_is_lost(
    inputs, feed, tmp_path
):
    input_dir = inputs()
    feed(
        stream_first_install,
        input_dir,
        installs_ios=[install("u1")],
        installs_android=[],
    )
    for commit_file in tmp_path.glob("output/first_installs/checkpoint/commits/*"):
        commit_file.unlink()
    result = feed(
        stream_first_install, input_dir, installs_android=[install("u1", at(days=1))]
    )
    assert to_sorted_tuples(result, "first_install_time", "last_install_time") == [
        (at(), at(days=1))
    ]


def test_abandoned_cart_is_emitted_on_event_time_timeout_and_retracted_by_late_purchase(
    inputs, feed
):
    def count_abandoned_after(*events):
        return feed(stream_abandoned_carts, inputs(), shop_events=list(events)).count()

    event_before_timeout = event(
        "screen_view", at(hours=1, microseconds=-1), device="other"
    )
    assert count_abandoned_after(event("add_to_cart"), event_before_timeout) == 0
    assert count_abandoned_after(event("screen_view", at(hours=1), device=None)) == 1
    assert count_abandoned_after(event("purchase", at(hours=1))) == 0


def test_current_rfm_scores_update_when_run_date_advances(inputs, feed):
    input_dir = inputs(shop_orders=[order("o1"), order("o2", time=at(days=1))])

    def compute_scores(day, *changes):
        options = {"run_date": date(2021, 12, day)}
        scores = feed(
            stream_rfm_current, input_dir, options, order_changes=list(changes)
        )
        return to_sorted_tuples(scores, "user_id", "cnt_orders", "r")

    assert compute_scores(1, change(1, order("o3", "u2"))) == [
        ("u1", 1, "3"),
        ("u2", 1, "3"),
    ]
    assert compute_scores(20, change(2, order("o3", "u2"), deleted=True)) == [
        ("u1", 2, "2")
    ]
