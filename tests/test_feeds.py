"""Test file streams over a table's directory: incremental reads, long-running queries and state expiry."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tallyworks.sources.tables import SCHEMAS
from tallyworks.streaming import feeds
from tallyworks.streaming.monitor import curve_table, monitor_view, stream_host_monitor
from tallyworks.streaming.ratings import stream_rating_posterior
from tallyworks.streaming.stocks import stream_stock_ingest
from tests.support.compare import assert_same_rows
from tests.support.expectations import assert_job_result
from tests.support.tables import Tables


def write_file_atomically(data_dir, table, name, rows):
    """Write a hidden Parquet file in the table's directory, then publish it with an atomic rename."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    Tables(table_dir).write(f".{name}", rows, SCHEMAS[table])
    return (table_dir / f".{name}.parquet").rename(table_dir / f"{name}.parquet")


def moment(seconds):
    return datetime(2024, 3, 10, 2, 30) + timedelta(seconds=seconds)


def samples(host, *offsets, load=1.0):
    return [
        {
            "hostname": host,
            "cluster_name": f"at {offset}",
            "ctime": moment(offset),
            "cpu_user": load,
        }
        for offset in offsets
    ]


def test_reads_only_new_files_and_deduplicates_ratings_after_compaction(
    spark, tables, tmp_path
):
    line_numbers = [*range(-70, 70), 2**40, 2**63 - 1]
    ratings = [
        {"line_no": line_no, "item_id": line_no % 3, "rating": line_no % 7}
        for line_no in line_numbers
    ]
    store_dir = str(tmp_path / "store")
    stream_rating_posterior(
        spark, tables.write("ratings", ratings[::2]).path, store_dir
    )
    compacted_file = write_file_atomically(
        tmp_path, "ratings", "compacted", ratings[:100]
    )
    stream_rating_posterior(spark, str(tmp_path), store_dir)

    # Deliberately corrupt the processed file so that any run that rereads it fails.
    compacted_file.write_bytes(bytes(100))
    write_file_atomically(tmp_path, "ratings", "new", ratings[90:] * 2)
    posterior_df = stream_rating_posterior(spark, str(tmp_path), store_dir)
    assert_job_result(
        stream_rating_posterior,
        posterior_df.toArrow(),
        tables.write("ratings", ratings),
    )
    assert {
        path.relative_to(store_dir).parts[0]
        for path in (tmp_path / "store").rglob("*.parquet")
    } == {"tallies"}


def test_backlog_is_split_into_batches_and_keeps_lowest_bar_no(spark, tmp_path):
    for bar_no in (2, 1, 3):
        write_file_atomically(
            tmp_path,
            "stock_bars",
            str(bar_no),
            [{"code": "A", "tran_date": date(2024, 1, 2), "bar_no": bar_no}],
        )
    assert_same_rows(
        stream_stock_ingest(spark, str(tmp_path), str(tmp_path / "store")).select(
            "bar_no"
        ),
        [(1,)],
    )
    assert len(list(tmp_path.glob("store/progress/commits/[0-9]*"))) == 3


def test_live_monitor_expires_inactive_hosts_and_resumes_after_stop(
    spark, tables, tmp_path, monkeypatch
):
    batch1 = (
        samples("busy", 0, 700, 701, 1000)
        + samples("gone", 10, 20)
        + samples("edge", 690, 700)
    )
    batch2 = (
        samples("busy", 701, 650)
        + samples("busy", 800, load=None)
        + samples("busy", 900, load=math.nan)
    )
    batch2 += (
        samples("edge", 700.000001) + samples("ancient", -(10**8)) + samples("gone", 30)
    )
    batch3 = samples("gone", 990, 691, 690)
    store_dir = str(tmp_path / "store")
    table = curve_table(spark, f"{store_dir}/table")

    monkeypatch.setattr(feeds, "POLL_SECONDS", 1)
    write_file_atomically(tmp_path, "host_metrics", "first", batch1)
    existing_query_ids = {query.id for query in spark.streams.active}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_host_monitor, spark, str(tmp_path), store_dir, live=True
        )
        while not (
            new_queries := [
                query
                for query in spark.streams.active
                if query.id not in existing_query_ids
            ]
        ):
            if future.done():
                pytest.fail(f"the monitor ended with {future.result()}")
            time.sleep(0.1)
        try:
            new_queries[0].processAllAvailable()
            state_df = table.read().selectExpr("hostname", "size(ctimes)")
            assert_same_rows(state_df, [("busy", 2), ("edge", 2), ("gone", 0)])
            assert_job_result(
                stream_host_monitor,
                monitor_view(table).toArrow(),
                tables.write("host_metrics", batch1),
            )
            write_file_atomically(tmp_path, "host_metrics", "second", batch2)
            new_queries[0].processAllAvailable()
        finally:
            new_queries[0].stop()
    assert_job_result(
        stream_host_monitor,
        future.result().toArrow(),
        tables.write("host_metrics", batch1 + batch2),
    )

    write_file_atomically(tmp_path, "host_metrics", "third", batch3)
    resumed_df = stream_host_monitor(spark, str(tmp_path), store_dir)
    assert_job_result(
        stream_host_monitor,
        resumed_df.toArrow(),
        tables.write("host_metrics", batch1 + batch2 + batch3),
    )
