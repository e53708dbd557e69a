"""Incremental mail archiving and retention purging."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.clock import month_start, timestamp_ntz_literal
from tallyworks.functions.text import join_non_null, null_to_empty
from tallyworks.registry import job
from tallyworks.sources.stores import AppendTable, DatedTable
from tallyworks.sources.tables import SCHEMAS, read_table
from tallyworks.workspace import new_scratch_path, stage

log = logging.getLogger(__name__)

INITIAL_WATERMARK = datetime(2024, 1, 1)
PURGED_MONTHS_BACK = (2, 3)

# Also store the date, since Spark can skip Parquet row groups on a date column but not on a timestamp_ntz.
ARCHIVE_SCHEMA = """msg_id long, received_at timestamp_ntz, sender string, receiver string, copy_to string,
    title string, body string, attach_filenames string, received_on date"""


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Flatten each message's address and attachment arrays into semicolon-delimited strings."""

    def format_address(receiver: Column) -> Column:
        return F.format_string(
            '"%s"<%s>',
            null_to_empty(receiver["display_name"]),
            null_to_empty(receiver["box"]),
        )

    def unescape_address(address: Column) -> Column:
        return F.replace(
            F.replace(address, F.lit("&nbsp;&lt;"), F.lit("<")),
            F.lit("&gt;"),
            F.lit(">"),
        )

    return messages.select(
        "msg_id",
        "received_at",
        F.concat_ws("", F.trim("sender_name"), F.trim("sender_box")).alias("sender"),
        join_non_null(
            F.transform(F.array_compact("receivers"), format_address), ";"
        ).alias("receiver"),
        join_non_null(F.transform("copy_to", unescape_address), ";").alias("copy_to"),
        "title",
        "body",
        F.translate(
            join_non_null(F.col("attachments"), ";"), "\N{NO-BREAK SPACE}", " "
        ).alias("attach_filenames"),
    )


def archive_mail(
    messages: DataFrame, store: str, first_sync_point: datetime = INITIAL_WATERMARK
) -> DataFrame:
    """Append messages received after the stored watermark to the archive, and return the archive.

    The watermark advances only after the messages are written. If a run fails between the two steps,
    the retry reprocesses the same messages and skips those already archived.
    """
    spark = messages.sparkSession
    archive = AppendTable(spark, f"{store}/archive", ARCHIVE_SCHEMA)
    watermarks = AppendTable(spark, f"{store}/sync_points", "synced_to timestamp_ntz")

    watermark = watermarks.read().agg(F.max("synced_to")).first()[0] or first_sync_point
    is_new = F.col("received_at") > timestamp_ntz_literal(watermark)
    new_messages = flatten_messages(messages.filter(is_new)).dropDuplicates(["msg_id"])
    is_recent = F.col("received_on") >= watermark.date()
    archive.insert_absent(
        new_messages.withColumn("received_on", F.col("received_at").cast("date")),
        ["msg_id"],
        among=is_recent,
    )
    next_watermark = (
        archive.read()
        .filter(is_recent & is_new)
        .agg(F.max("received_at").alias("synced_to"))
    )
    watermarks.append(next_watermark.dropna())
    return archive.read().drop("received_on")


@job
def mail_archive_sync(
    spark: SparkSession,
    data_dir: str,
    first_sync_point: datetime = INITIAL_WATERMARK,
    store: str | None = None,
) -> DataFrame:
    """Archive all mail received since the last run, flattening array columns to strings."""
    messages = read_table(spark, data_dir, "mail_messages")
    return archive_mail(
        messages, store or new_scratch_path(spark, "mail-archive"), first_sync_point
    )


def mailbox_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the mailbox table, partitioned by ``month`` so that purging does not rewrite data."""
    return DatedTable(spark, path, f"{SCHEMAS['mail_messages']}, month date", "month")


@dataclass(frozen=True)
class PurgeResult:
    """The purged ``messages`` and the directories from earlier runs that still contain purged data."""

    messages: DataFrame
    leftover_folders: list[str]


def purge_mail(mailbox: DatedTable, today: date) -> PurgeResult:
    """Drop the partitions two and three calendar months before ``today`` and return the purged messages.

    Files written by this run are deleted. Files from earlier runs are dropped from the table immediately but
    remain on disk; their directories are returned and logged in a warning so a retention policy can delete them.
    """
    months = [month_start(today, offset) for offset in PURGED_MONTHS_BACK]
    months_back = F.months_between(F.lit(month_start(today)), "month").cast("int")
    expired = mailbox.read().filter(F.col("month").isin(months))
    purged = stage(
        expired.select(
            "msg_id", "received_at", months_back.alias("months_back")
        ).distinct()
    )
    mailbox.drop_partitions(months)
    mailbox.reclaim()
    if stale_dirs := mailbox.superseded():
        log.warning(
            "folders of earlier runs are no longer part of the mailbox and can be removed: %s",
            ", ".join(stale_dirs),
        )
    return PurgeResult(purged, stale_dirs)


@job
def mail_retention_purge(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2024, 12, 31),
    store: str | None = None,
) -> DataFrame:
    """Apply the retention policy to the mailbox, loading it from the input if missing, and return purged messages."""
    mailbox = mailbox_table(spark, store or new_scratch_path(spark, "mailbox"))
    if not mailbox.exists():
        messages = read_table(spark, data_dir, "mail_messages")
        mailbox.replace_partitions(
            messages.withColumn(
                "month", F.trunc(F.col("received_at").cast("date"), "month")
            )
        )
    return purge_mail(mailbox, today).messages
