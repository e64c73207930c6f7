"""Tests for failure recovery and idempotency of incremental jobs."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from appmarts.jobs import discover_jobs
from appmarts.plans.acquisition.installs import first_install
from appmarts.plans.acquisition.profiles import customer_profiles
from appmarts.plans.acquisition.upsert import user_attribution_upsert
from appmarts.plans.dashboards import export_marts
from appmarts.plans.nightly import marts_nightly_run, publish_marts
from appmarts.plans.orders.replica import orders_replica_merge
from appmarts.plans.privacy import PurgeIncomplete, personal_data_purge
from appmarts.plans.push.refresh import push_mart_daily_refresh
from appmarts.plans.quality.links import source_reference_audit
from appmarts.plans.quality.order_lines import order_lines_quarantine
from appmarts.plans.rfm.backfill import rfm_backfill, written_by
from appmarts.plans.rfm.growth import rfm_add_days
from appmarts.plans.rfm.restate import rfm_snapshots_restate
from appmarts.plans.sales.refresh import sku_sales_refresh
from appmarts.sources import files
from appmarts.sources.inputs import read_input
from appmarts.sources.schemas import SchemaMismatch
from appmarts.sources.tables import open_table
from tests.support.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.support.failures import stop_before_commit, unreadable
from tests.support.rows import (
    at,
    change,
    event,
    form,
    install,
    line,
    order,
    product,
    push,
    user,
    write_table,
)

THREE_DAY_RANGE = {"start": date(2021, 12, 1), "end": date(2021, 12, 4)}


def get_modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_nightly_run_resumes_and_rerun_is_noop(spark, awkward_dir, output_dir):
    manifest = marts_nightly_run(spark, awkward_dir, output_dir)
    assert to_sorted_tuples(manifest, "attempt", "mart") == [
        (1, "push_attribution_mart"),
        (1, "user_attribution"),
        (2, "funnel_weekly"),
        (2, "rfm_snapshots"),
        (2, "sku_sales"),
    ]
    for mart, row_count in to_sorted_tuples(manifest, "mart", "row_count"):
        expected = run_reference_sql(awkward_dir, mart)
        assert row_count == expected.num_rows
        assert_same_rows(open_table(spark, output_dir, mart).read(), expected)

    mtimes_before = get_modification_times(output_dir)
    assert_same_rows(publish_marts(spark, awkward_dir, output_dir), manifest)
    assert get_modification_times(output_dir) == mtimes_before


def test_nightly_run_writes_nothing_if_input_column_is_missing(
    spark, inputs, output_dir
):
    input_dir = inputs()
    write_table(Path(input_dir, "products.parquet"), "locations", [])
    with pytest.raises(SchemaMismatch, match="sku should be string but is missing"):
        publish_marts(spark, input_dir, output_dir)
    assert not Path(output_dir).exists()


def test_backfill_restart_writes_only_uncommitted_partitions(spark, inputs, output_dir):
    input_dir = inputs(shop_users=[user()], shop_orders=[order("o1")])
    rfm_backfill(
        spark, input_dir, output_dir, **THREE_DAY_RANGE, stop_after=date(2021, 12, 1)
    )
    first_day_dirs = open_table(spark, output_dir, "rfm_snapshots").folders()
    with stop_before_commit("rfm_snapshots"):
        rfm_backfill(spark, input_dir, output_dir, **THREE_DAY_RANGE)
    summary = rfm_backfill(spark, input_dir, output_dir, **THREE_DAY_RANGE)
    assert to_sorted_tuples(summary, "written_by", "users") == [(1, 1), (2, 1), (2, 1)]
    assert (
        open_table(spark, output_dir, "rfm_snapshots").folders()[:1] == first_day_dirs
    )


def test_nightly_run_only_appends_to_rfm_history(spark, inputs, output_dir):
    input_dir = inputs(shop_users=[user()], shop_orders=[order("o1")])
    rfm_backfill(spark, input_dir, output_dir, **THREE_DAY_RANGE)
    publish_marts(
        spark, input_dir, output_dir, date(2021, 12, 6), rfm_start=date(2021, 12, 3)
    )
    history = open_table(spark, output_dir, "rfm_snapshots")
    assert list(written_by(history).values()) == [1, 1, 1, 2, 2]
    assert history.read().count() == 5


def test_rfm_add_days_catches_up_without_restating_existing_snapshots(
    spark, inputs, output_dir
):
    total_update = change(1, order("o1", total=70.0), time=at(days=2))
    input_dir = inputs(
        shop_users=[user()], shop_orders=[order("o1")], order_changes=[total_update]
    )

    def run_nightly(day):
        history = rfm_add_days(
            spark, input_dir, output_dir, date(2021, 12, day), date(2021, 12, 1)
        )
        return [
            (total, added_on.day)
            for total, added_on in to_sorted_tuples(history, "total", "added_on")
        ]

    assert run_nightly(1) == []
    assert run_nightly(3) == [(10, 3), (10, 3)]
    with stop_before_commit("rfm_snapshots"):
        run_nightly(4)
    assert run_nightly(5) == run_nightly(3) == [(10, 3), (10, 3), (70, 5), (70, 5)]


@pytest.mark.parametrize(
    "name", ["daily_events_scan", "active_devices_approx", "push_reach_approx"]
)
def test_rerun_reads_only_new_partitions(spark, inputs, tmp_path, output_dir, name):
    def append_events(*events):
        for table in ("app_events", "shop_events"):
            df = read_input(spark, inputs(app_events=list(events)), "app_events")
            df.write.mode("append").partitionBy("event_date").parquet(
                f"{input_dir}/{table}.parquet"
            )

    job = discover_jobs()[name]
    input_dir = str(tmp_path / "input")
    today = date(2022, 1, 10)
    append_events(push(), push(event_date=today))
    job(spark, input_dir, output_dir)
    append_events(
        push(device="d2", event_date=date(2021, 12, 5)),
        push(device="d3", event_date=today),
    )
    expected = job(spark, input_dir).toArrow()
    with unreadable(list(Path(input_dir).glob("*/event_date=2021-12-01"))):
        assert_same_rows(job(spark, input_dir, output_dir), expected)


def test_backfill_rejects_table_with_mismatched_schema(spark, inputs, output_dir):
    mismatched_df = spark.sql(
        "SELECT DATE '2021-12-01' AS execution_date, 1 AS visitors"
    )
    open_table(spark, output_dir, "rfm_snapshots", "execution_date").replace(
        mismatched_df
    )
    with pytest.raises(SchemaMismatch):
        rfm_backfill(spark, inputs(), output_dir, **THREE_DAY_RANGE)


def test_restatement_corrects_snapshots_and_is_idempotent(spark, inputs, output_dir):
    input_dir = inputs(
        shop_users=[user("u1"), user("u2"), user("u3")],
        shop_orders=[order("o1", "u1", at(days=2)), order("o2", "u3", at(days=2))],
        order_changes=[change(1, order("o1", "u2", at(days=2)))],
    )
    audit = rfm_snapshots_restate(spark, input_dir, output_dir, **THREE_DAY_RANGE)
    assert to_sorted_tuples(audit, "user_id", "change") == [
        ("u1", "removed"),
        ("u2", "added"),
    ]
    snapshots = open_table(spark, output_dir, "rfm_snapshots").read()
    assert to_sorted_tuples(snapshots, "user_id") == [("u2",), ("u3",)]
    assert rfm_snapshots_restate(
        spark, input_dir, output_dir, **THREE_DAY_RANGE
    ).isEmpty()
    assert open_table(spark, output_dir, "rfm_restatements").read().count() == 2


def test_replica_merge_recovers_from_failure_and_ignores_stale_changes(
    spark, inputs, output_dir
):
    def merge(*changes):
        input_dir = inputs(
            shop_orders=[order("o1"), order("o2")], order_changes=list(changes)
        )
        return to_sorted_tuples(
            orders_replica_merge(spark, input_dir, output_dir), "_id", "change_seq"
        )

    assert merge(change(5, order("o1"), deleted=True)) == [("o2", None)]
    with stop_before_commit("orders_replica"):
        merge(change(6, order("o2"), deleted=True))
    assert merge(change(4, order("o1"))) == [("o2", None)]
    assert merge(change(7, order("o1", time=None))) == [("o1", 7), ("o2", None)]


def test_late_event_restates_only_affected_push_mart_partition(
    spark, inputs, output_dir
):
    late_event = event("search", at(minutes=20), event_date=date(2021, 12, 5))
    first_day = [
        push(),
        event("view_ad", at(minutes=1)),
        event("view_ad", at(minutes=40)),
        late_event,
    ]
    second_day = [push(at(days=1)), event("view_ad", at(days=1, minutes=1))]
    input_dir = inputs(app_events=first_day + second_day)

    def refresh(day):
        mart = push_mart_daily_refresh(
            spark, input_dir, output_dir, date(2021, 12, day), 0
        )
        return to_sorted_tuples(mart, "view_ad_hits", "status")

    def get_second_day_dirs():
        return open_table(spark, output_dir, "push_mart_daily").folders(
            [date(2021, 12, 2)]
        )

    assert refresh(5) == [(1, "same"), (1, "same")]
    dirs_before = get_second_day_dirs()
    assert refresh(6) == [(1, "same"), (2, "restated")]
    assert get_second_day_dirs() == dirs_before
    mtimes_before = get_modification_times(output_dir)
    assert refresh(6) == [(1, "same"), (2, "same")]
    assert get_modification_times(output_dir) == mtimes_before


def test_sales_refresh_covers_shared_receipts_and_skips_unaffected_weeks(
    spark, inputs, output_dir
):
    orders = [
        order("o1", "u1", at(), order_num=1),
        order("o2", "u1", at(days=7), order_num=2),
        order("o3", "u2", at(days=14), order_num=2),
        order("o4", "u2", at(days=21), order_num=4),
    ]
    sku_sales_refresh(spark, inputs(shop_orders=orders), output_dir)
    input_dir = inputs(
        shop_orders=orders, order_changes=[change(1, orders[0], deleted=True)]
    )
    expected = run_reference_sql(input_dir, "sku_sales_refresh")
    assert_same_rows(sku_sales_refresh(spark, input_dir, output_dir), expected)
    assert (
        max(open_table(spark, output_dir, "sku_sales").last_changed_days())
        == "2021-12-12"
    )
    assert_same_rows(sku_sales_refresh(spark, input_dir, output_dir), expected)


def test_new_order_does_not_rewrite_users_earlier_weeks(spark, inputs, output_dir):
    orders = [order(f"o{week}", time=at(weeks=week)) for week in range(4)]
    changes = [change(1, orders.pop()), change(2, orders[0] | {"total": 99.0})]
    input_dir = inputs(shop_orders=orders, order_changes=changes)
    refreshed_df = sku_sales_refresh(spark, input_dir, output_dir)
    assert_same_rows(refreshed_df, run_reference_sql(input_dir, "sku_sales_refresh"))
    assert open_table(spark, output_dir, "sku_sales").last_changed_days() == {
        "2021-12-19"
    }


def test_attribution_upsert_is_idempotent(spark, inputs, output_dir):
    later_time = datetime(2021, 12, 19)
    input_dir = inputs(
        shop_users=[user("quiet"), user("tied"), user("young", later_time)],
        installs_ios=[install("tied")],
        installs_android=[install("tied", event_time=later_time)],
    )
    first_run = user_attribution_upsert(spark, input_dir, output_dir)
    statuses = [
        status for _, status in to_sorted_tuples(first_run, "user_id", "status")
    ]
    assert statuses == ["same", "restated", "restated", "new"]
    second_run = user_attribution_upsert(spark, input_dir, output_dir)
    assert_same_rows(second_run.drop("status"), first_run.drop("status"))
    assert not open_table(
        spark, output_dir, "user_attribution_current"
    ).last_changed_days()


def test_rerun_overwrites_profile_export(spark, inputs, output_dir):
    for total in (10.0, None):
        input_dir = inputs(shop_users=[user()], shop_orders=[order("o1", total=total)])
        customer_profiles(spark, input_dir, output_dir)
    exported_df = spark.read.parquet(f"{output_dir}/customer_profiles")
    assert to_sorted_tuples(exported_df, "user_id", "type") == [("u1", "error")]
    assert [path.parent.name for path in Path(output_dir).rglob("*.parquet")] == [
        "type=error"
    ]


def test_exports_include_order_changes_and_are_readable_by_pyarrow(
    spark, inputs, output_dir
):
    date_update = change(1, order("o1", time=at(days=16)))
    input_dir = inputs(
        shop_users=[user()], shop_orders=[order("o1")], order_changes=[date_update]
    )
    assert to_sorted_tuples(export_marts(spark, input_dir, output_dir)) == [
        ("rfm_snapshots", date(2021, 12, 17), 1),
        ("rfm_snapshots", date(2021, 12, 18), 1),
        ("sku_sales", date(2021, 12, 12), 1),
        ("user_attribution", None, 1),
    ]
    sales = pq.read_table(f"{output_dir}/sku_sales")
    assert to_sorted_tuples(sales, "order_id", "week") == [("o1", "2021-12-12")]
    assert (
        "local_date"
        in pq.read_table(f"{output_dir}/push_attribution_mart").column_names
    )


def test_interrupted_purge_resumes_and_erases_pii_from_all_files(
    spark, inputs, output_dir, monkeypatch
):
    # The cutoff is the first day on which an account or an order counts as recent.
    before_cutoff = datetime(2021, 10, 11, 23, 59)
    cutoff = datetime(2021, 10, 12)
    phones = {"gone": "+971500000001", "shared": "0500000002", "buyer": "500000002"}
    old_users = [
        user(user_id, before_cutoff, phone) for user_id, phone in phones.items()
    ]
    input_dir = inputs(
        shop_users=[*old_users, user("new", cutoff)],
        shop_orders=[
            order("o1", "gone", before_cutoff),
            order("o2", "buyer", cutoff, state="failed"),
        ],
        promo_forms=[
            form("0500000001"),
            form("0500000001"),
            form("500000002"),
            form(None),
        ],
    )
    with stop_before_commit("rfm_snapshots"):
        personal_data_purge(spark, input_dir, output_dir)
    report = personal_data_purge(spark, input_dir, output_dir)
    assert to_sorted_tuples(report.filter("erased > 0")) == [
        ("promo_forms", "contact", 4, 1, 2),
        ("rfm_snapshots", "email", 49, 0, 49),
        ("rfm_snapshots", "phone", 49, 0, 49),
        ("shop_users", "email", 4, 2, 2),
        ("shop_users", "phone", 4, 1, 2),
        ("user_attribution", "phone", 4, 1, 2),
    ]
    parquet_files = map(pq.ParquetFile, Path(output_dir).rglob("*.parquet"))
    contents = str([file.read().to_pylist() for file in parquet_files])
    assert (
        "500000001" not in contents and "gone@" not in contents and "buyer@" in contents
    )

    mtimes_before = get_modification_times(output_dir)
    monkeypatch.setattr(files, "_RUN", "another")
    assert_same_rows(personal_data_purge(spark, input_dir, output_dir), report)
    assert get_modification_times(output_dir) == mtimes_before
    with pytest.raises(PurgeIncomplete, match="shop_users"):
        personal_data_purge(spark, input_dir, output_dir, dormant_days=1)
    assert mtimes_before.keys() <= get_modification_times(output_dir).keys()


def test_rejected_rows_are_persisted_alongside_results(spark, inputs, output_dir):
    # The truncated JSON is synthetic test data.
    orders = [
        order("o1", lines=[line(), {"product_id": "p0"}]),
        order("o2", line_items="[{"),
    ]
    input_dir = inputs(
        shop_orders=orders,
        products=[product("p1", "milk", None)],
        shop_users=[user()],
        installs_ios=[install("u1"), install(None), install("u1", time=None)],
    )
    for job in (order_lines_quarantine, first_install, source_reference_audit):
        job(spark, input_dir, output_dir)

    def read_output(table_name, *columns):
        return to_sorted_tuples(
            open_table(spark, output_dir, table_name).read(), *columns
        )

    assert read_output("order_lines_accepted", "order_id", "line_no", "quantity") == [
        ("o1", 1, 2)
    ]
    assert read_output("order_lines_quarantine") == [
        ("o1", 2, "unknown_product", '{"product_id":"p0"}'),
        ("o2", None, "malformed", "[{"),
    ]
    assert read_output("install_rows_set_aside") == [("ios", 3, 2)]
    assert read_output("orphan_values") == [
        ("line_product", "p0", 1),
        ("order_location", "l1", 2),
    ]
