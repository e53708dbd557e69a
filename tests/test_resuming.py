"""Jobs that keep a store: run in parts, repeated or stopped halfway, they end with the same rows."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyworks.parallel import get_shuffle_partitions
from tallyworks.plans.funds.net_values import fund_nav_sync
from tallyworks.plans.mail.archive import (
    mail_archive_sync,
    mail_retention_purge,
    mailbox_table,
    purge_mail,
)
from tallyworks.plans.scheduling.status import (
    job_status_init,
    job_status_update,
    status_table,
)
from tallyworks.plans.stocks.companies import (
    company_basics_load,
    financial_statements_load,
    top_holders_load,
)
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.tables import SCHEMAS
from tallyworks.streaming import hosts
from tallyworks.streaming.feeds import read_file_stream, catch_up
from tallyworks.streaming.monitor import stream_host_monitor
from tallyworks.streaming.ratings import stream_rating_posterior
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.expectations import assert_job_result

MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)


@pytest.mark.parametrize(
    ("job", "source", "options"),
    [
        (fund_nav_sync, "fund_quotes", {"storage": "table"}),
        (fund_nav_sync, "fund_quotes", {"storage": "csv"}),
        (company_basics_load, "company_reports", {}),
        (top_holders_load, "company_reports", {}),
        (financial_statements_load, "company_reports", {}),
    ],
)
def test_download_by_download_equals_all_at_once(
    spark, tables, tmp_path, job, source, options
):
    rows = write_edge_case_tables(tables).rows(source)
    days = sorted({row["fetched_on"] for row in rows})
    downloads = [[row for row in rows if row["fetched_on"] == day] for day in days]
    for batch in [*downloads[:2], rows, rows]:
        stored = job(
            spark,
            tables.write(source, batch).path,
            store=str(tmp_path / "store"),
            **options,
        )
    assert_job_result(job, stored.toArrow(), tables)


def test_a_report_load_reads_only_the_stored_years_that_it_brings(
    spark, tables, tmp_path
):
    def load(*days):
        reports = [
            {"row_no": 1, "report_kind": "basics", "code": "A", "fetched_on": day}
            for day in days
        ]
        return company_basics_load(
            spark, tables.write("company_reports", reports).path, store=str(tmp_path)
        )

    long_ago = date(2019, 5, 6)
    load(long_ago, MONDAY)
    (old_file,) = tmp_path.glob("*/stat_year=2019/*.parquet")
    content = old_file.read_bytes()
    # The damage is made up for the test: a load that opened this file would fail.
    old_file.write_bytes(bytes(len(content)))
    stored = load(MONDAY, TUESDAY)
    old_file.write_bytes(content)
    assert_same_rows(stored.select("stat_date"), [(long_ago,), (MONDAY,), (TUESDAY,)])


@pytest.mark.parametrize(
    "job", [stream_rating_posterior, stream_host_monitor, fund_nav_sync]
)
def test_rows_that_were_written_but_not_committed_count_once(
    spark, tables, tmp_path, monkeypatch, job
):
    def mark_or_stop(folder, relative):
        if relative.startswith(
            "table_version=2"
            if job.__name__.startswith("stream")
            else "table_version=1"
        ):
            raise InterruptedError
        mark(folder, relative)

    mark = Folder.mark
    with monkeypatch.context() as patch, pytest.raises(
        (InterruptedError, StreamingQueryException)
    ):
        patch.setattr(Folder, "mark", mark_or_stop)
        job(spark, write_edge_case_tables(tables).path, str(tmp_path))
    assert_job_result(job, job(spark, tables.path, str(tmp_path)).toArrow(), tables)


@pytest.mark.parametrize(("job", "source"), [(fund_nav_sync, "fund_quotes")])
def test_a_second_sync_reads_no_stored_row(spark, tables, tmp_path, job, source):
    rows = write_edge_case_tables(tables).rows(source)
    first_day = min(row["fetched_on"] for row in rows)
    earlier = [row for row in rows if row["fetched_on"] == first_day]
    assert not job(spark, tables.write(source, earlier).path, str(tmp_path)).isEmpty()
    contents = {path: path.read_bytes() for path in tmp_path.glob("*/*.parquet")}
    # The damage is made up for the test: a sync that opened these files would fail.
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    stored = job(spark, tables.write(source, rows).path, str(tmp_path))
    for path, content in contents.items():
        path.write_bytes(content)
    assert_job_result(job, stored.toArrow(), tables)


def test_a_table_that_is_rewritten_with_further_rows_counts_each_once(
    spark, tables, tmp_path
):
    ratings = write_edge_case_tables(tables).rows("ratings")
    for part in (ratings[:10], ratings[::2] + ratings[1:10:2], ratings):
        beliefs = stream_rating_posterior(
            spark, tables.write("ratings", part).path, str(tmp_path)
        )
    assert_job_result(stream_rating_posterior, beliefs.toArrow(), tables)


@pytest.mark.parametrize(
    "job",
    [
        hosts.stream_host_latest,
        hosts.stream_host_sliding_window,
        hosts.stream_cluster_cpu,
    ],
)
def test_a_late_file_counts_whenever_its_rows_were_stored(spark, tables, tmp_path, job):
    metrics = pq.read_table(
        write_edge_case_tables(tables).folder / "host_metrics.parquet"
    )
    (tmp_path / "host_metrics.parquet").mkdir()
    for number, part in enumerate([metrics[::2], metrics[1::2]]):
        pq.write_table(part, tmp_path / f"host_metrics.parquet/{number}.parquet")
        result = job(spark, str(tmp_path), store=str(tmp_path / "store"))
    assert_job_result(job, result.toArrow(), tables)
    if job is hosts.stream_host_latest:
        # Although it began on a few rows, the stream has all the state partitions that the session asks for.
        assert (
            len(list(tmp_path.glob("store/progress/state/0/[0-9]*")))
            == get_shuffle_partitions(spark)
            > 1
        )


def test_a_live_feed_counts_a_sample_that_is_days_late_once(spark, tmp_path):
    seen = hosts.sample_table(spark, tmp_path / "seen")
    table = hosts.window_table(spark, tmp_path / "table")
    for number, times in enumerate(
        [[(10, 2, 59), (20, 0, 0)], [(10, 2, 59), (10, 3, 0)]]
    ):
        samples = [
            {"hostname": "a", "ctime": datetime(2024, 3, *time), "cpu_user": 1.0}
            for time in times
        ]
        spark.createDataFrame(samples, SCHEMAS["host_metrics"]).write.parquet(
            f"{tmp_path}/landing/{number}"
        )
        stream = read_file_stream(spark, tmp_path / "landing", SCHEMAS["host_metrics"])
        catch_up(
            hosts.follow_windows(stream, seen, table), tmp_path / "checkpoint"
        ).awaitTermination()
    assert table.read().agg(F.count("*"), F.sum("n_samples")).first() == (11, 15)


def test_the_archive_takes_only_mail_after_its_stored_sync_point(
    spark, tables, tmp_path
):
    for days in ([1, 5], [3, 5, 6]):
        tables.write(
            "mail_messages",
            [{"msg_id": day, "received_at": datetime(2024, 6, day)} for day in days],
        )
        archive = mail_archive_sync(spark, tables.path, store=str(tmp_path))
    assert_same_rows(archive.select("msg_id"), [(1,), (5,), (6,)])


def test_purged_and_remaining_mail_make_up_the_mailbox(spark, tables, tmp_path):
    messages = write_edge_case_tables(tables).rows("mail_messages")
    purged = mail_retention_purge(
        spark, tables.path, date(2025, 1, 15), str(tmp_path)
    ).collect()
    assert {(row.received_at.month, row.months_back) for row in purged} == {
        (11, 2),
        (10, 3),
    }
    gone = {row.msg_id for row in purged}
    remaining = mailbox_table(spark, tmp_path).read().select("msg_id", "body")
    assert_same_rows(
        remaining,
        [(row["msg_id"], row["body"]) for row in messages if row["msg_id"] not in gone],
    )
    on_disk = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert_same_rows(on_disk.select("msg_id", "body"), remaining)
    assert (
        mail_retention_purge(
            spark, tables.path, date(2025, 1, 15), str(tmp_path)
        ).count()
        == 0
    )


def test_a_purge_names_the_files_of_earlier_runs_and_leaves_them(
    spark, tables, tmp_path, caplog
):
    tables.write("mail_messages", [{"msg_id": 1, "received_at": datetime(2024, 6, 1)}])
    for today in (date(2024, 6, 2), date(2024, 8, 2)):
        mail_retention_purge(spark, tables.path, today, str(tmp_path))
    assert mailbox_table(spark, tmp_path).read().isEmpty()
    assert "month=2024-06-01" in caplog.text and list(
        tmp_path.glob("*/month=2024-06-01/*.parquet")
    )
    left = purge_mail(mailbox_table(spark, tmp_path), date(2025, 1, 1)).leftover_folders
    assert left == [f"file:{tmp_path}/table_version=1/month=2024-06-01"]


def test_scheduler_passes_work_down_a_chain_one_day_at_a_time(spark, tables, tmp_path):
    waiting = {"dt": MONDAY, "job_type": 0, "status": 0, "set_tables": ["t"]}
    tables.write(
        "job_status",
        [waiting | {"job_id": "a"}, waiting | {"job_id": "b", "parent_ids": ["a"]}],
    )
    landed = {
        "schema_name": "ods",
        "obj_kind": "table",
        "obj_name": "t",
        "data_dates": [MONDAY, TUESDAY],
    }
    tables.write("warehouse_objects", [landed])

    def statuses_after(job, **options):
        job(spark, tables.path, store=str(tmp_path), **options)
        return [
            row.status
            for row in status_table(spark, tmp_path)
            .read()
            .orderBy("dt", "job_id")
            .collect()
        ]

    assert statuses_after(job_status_update) == [1, 0]
    assert statuses_after(job_status_init) == [1, 0, 0, 0]
    assert statuses_after(job_status_update, day=TUESDAY) == [1, 0, 1, 0]
    assert statuses_after(job_status_init) == [1, 0, 1, 0]
    assert statuses_after(job_status_update) == [1, 1, 1, 1]
