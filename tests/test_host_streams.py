"""Test host metric streams one micro-batch at a time, covering state retention and edge-case rows."""

import math
from itertools import count

import pytest
from tallyworks.sources.tables import SCHEMAS
from tallyworks.streaming.feeds import read_file_stream, catch_up
from tallyworks.streaming.hosts import (
    follow_ticks,
    follow_windows,
    sample_table,
    stream_cluster_cpu,
    tick_table,
    window_table,
)
from tallyworks.streaming.monitor import curve_table, follow_curves, monitor_view
from tests.support.compare import assert_same_rows
from tests.test_feeds import write_file_atomically, moment


def sample(host, offset, load=1.0, cluster="north", is_master=False):
    ctime = None if offset is None else moment(offset)
    return {
        "hostname": host,
        "ctime": ctime,
        "cpu_user": load,
        "cluster_name": cluster,
        "is_master": is_master,
    }


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that streams one more micro-batch into the given tables."""
    batch_ids = count()

    def process_batch(rows, build_writer, *target_tables):
        landing_dir = write_file_atomically(
            tmp_path, "host_metrics", str(next(batch_ids)), rows
        ).parent
        stream_df = read_file_stream(spark, landing_dir, SCHEMAS["host_metrics"])
        catch_up(
            build_writer(stream_df, *target_tables), tmp_path / "progress"
        ).awaitTermination()

    return process_batch


def test_monitor_handles_nulls_duplicates_and_empty_batches(spark, tmp_path, feed):
    batch1 = [
        sample(None, 0),
        sample("a", 0, -0.0),
        sample("a", 5, None),
        sample("a", 10, math.nan),
    ] * 2
    batch1 += [sample("a", None), sample("untimed", None), sample("b", 20, 7.0)]
    batch2 = [
        sample(None, 30, 2.0, cluster=None),
        sample("a", 10, math.nan),
        sample("a", 7, math.inf),
    ]
    batch2 += [
        sample("b", 20, 3.0, cluster="south"),
        sample("b", -280),
        sample("b", -279.999999, 4.0),
    ]
    table = curve_table(spark, tmp_path / "table")
    for rows in ([], batch1, [], batch2):
        feed(rows, follow_curves, table)
    expected = [
        (None, None, moment(30), False, [moment(0), moment(30)], [1.0, 2.0], 2.0),
        (
            "a",
            "north",
            moment(10),
            False,
            [*map(moment, (0, 5, 7, 10))],
            [-0.0, None, math.inf, math.nan],
            -0.0,
        ),
        (
            "b",
            "north",
            moment(20),
            False,
            [moment(-279.999999), moment(20)],
            [4.0, 7.0],
            7.0,
        ),
    ]
    assert_same_rows(monitor_view(table), expected)
    assert str(table.read().filter("hostname = 'a'").first().cpu_users[0]) == "-0.0"


@pytest.mark.parametrize("max_changes", [2, 32])
def test_inactive_host_curve_is_retained_until_expiry(
    spark, tmp_path, feed, max_changes
):
    table = curve_table(spark, tmp_path / "table")
    table.max_changes = max_changes
    batch1 = [sample("back", 0), sample("gone", 0)]
    for rows in (
        batch1,
        [sample("a", 300)],
        [sample("a", 599)],
        [sample("back", 299.5)],
    ):
        feed(rows, follow_curves, table)
    view_df = monitor_view(table).selectExpr("hostname", "size(ctimes)")
    assert_same_rows(view_df, [("a", 2), ("back", 2), ("gone", 0)])

    feed([sample("a", 900)], follow_curves, table)
    state_df = table.read().selectExpr("hostname", "last_time", "size(ctimes)")
    assert_same_rows(
        state_df,
        [("a", moment(900), 1), ("back", moment(299.5), 0), ("gone", moment(0), 0)],
    )


def test_windows_handle_nulls_duplicates_and_empty_batches(
    spark, tmp_path, feed, as_if_large
):
    batch1 = [
        sample(None, 0),
        sample(None, 0, 4.0),
        sample("a", 0, -0.0),
        sample("a", 5, None),
        sample("a", None),
    ] * 2
    batch1 += [
        sample("b", 0, 1.0),
        sample("b", 0, 2.0),
        sample("c", 0, math.nan),
        sample("untimed", None),
    ]
    batch2 = [
        sample(None, 0),
        sample("a", 5, None),
        sample("a", 59.999999, math.inf),
        sample("b", 0, 9.0),
    ]
    dedup_table = sample_table(spark, tmp_path / "seen")
    table = window_table(spark, tmp_path / "table")
    for rows in ([], batch1, [], batch2):
        feed(rows, follow_windows, dedup_table, table)
    # Only exact duplicates are dropped within a batch, and a null hostname never matches a stored sample.
    host_stats = [
        (None, 3, 2.0, 4.0),
        ("a", 3, 0.0, 0.0),
        ("b", 2, 1.5, 2.0),
        ("c", 1, None, None),
    ]
    starts = range(-240, 1, 60)
    expected = [
        (host, moment(start), moment(start + 300), *stats)
        for host, *stats in host_stats
        for start in starts
    ]
    assert_same_rows(table.read(), expected)
    assert str(table.read().filter("hostname = 'a'").first().max_cpu_user) == "0.0"


def test_ticks_handle_nulls_duplicates_and_empty_batches(
    spark, tmp_path, feed, as_if_large
):
    batch1 = [
        sample("head", 0, 8.0, is_master=True),
        sample("a", 1, 1.0),
        sample("a", 4, math.nan),
    ] * 2
    batch1 += [
        sample("b", 3, 2.0),
        sample(None, 0, 6.0),
        sample("unsure", 0, 9.0, is_master=None),
    ]
    batch1 += [sample("a", None), sample("a", 5, None), sample("c", 0, cluster=None)]
    batch2 = [
        sample("a", 2, 4.0),
        sample("b", 1, 7.0),
        sample("b", 3, 2.0),
        sample("d", 0, 3.0, cluster=None),
    ]
    table = tick_table(spark, tmp_path / "table")
    for rows in ([], batch1, [], batch2):
        feed(rows, follow_ticks, table)
    # A null cluster never matches a stored tick, and a sample with a null timestamp is never a host's latest.
    expected = [
        (
            "north",
            False,
            8.0,
            4.0,
            [None, "a", "b", "head", "unsure"],
            [6.0, 4.0, 2.0, 8.0, 9.0],
        ),
        (None, False, None, 3.0, ["d"], [3.0]),
        ("north", True, None, None, ["a"], [None]),
    ]
    select_exprs = (
        "cluster_name",
        "tick IS NULL",
        "master_cpu",
        "segment_avg_cpu",
        "hosts.hostname",
        "hosts.cpu_user",
    )
    assert_same_rows(table.read().selectExpr(*select_exprs), expected)
