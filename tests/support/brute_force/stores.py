"""Reference implementations of watchlist parsing, incremental loads and job scheduling, replaying runs in order."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from urllib.parse import quote_plus

import yaml

from tests.support.brute_force.files import DECIMAL, parse_iso_date


def _parse_watchlist_entries(tables):
    for file in tables.files("catalog"):
        try:
            document = yaml.load(file["file_bytes"].decode(), yaml.BaseLoader)
        except (UnicodeDecodeError, yaml.YAMLError):
            continue
        entries = []
        for name, section in document.items() if isinstance(document, dict) else []:
            if name == "stocks" and isinstance(section, list):
                entries += [("stock", name, None, entry) for entry in section]
            elif isinstance(section, dict) and isinstance(
                section.get("products"), list
            ):
                entries += [
                    ("fund", name, section.get("catalog"), entry)
                    for entry in section["products"]
                ]
        valid_entries = [
            item
            for item in entries
            if isinstance(item[-1], dict) and item[-1].get("code")
        ]
        yield from (
            (file["file_id"], entry_no, *item)
            for entry_no, item in enumerate(valid_entries, 1)
        )


def _get_watchlist_codes(tables, asset_kind):
    return {
        entry["code"]
        for _, _, kind, _, _, entry in _parse_watchlist_entries(tables)
        if kind == asset_kind
    }


def watchlist_flatten(tables):
    entries = list(_parse_watchlist_entries(tables))
    group_sizes = Counter(group for *_, group, _ in entries if group is not None)
    for file_id, entry_no, kind, section, group, entry in entries:
        shares = (
            int(entry["share"])
            if re.fullmatch("[-+]?[0-9]+", entry.get("share", ""))
            else None
        )
        details = (
            entry["code"],
            entry.get("desc"),
            shares,
            *map(entry.get, ("url", "value_type", "agent")),
        )
        yield file_id, entry_no, kind, section, group, *details, kind == "fund" and (
            shares or 0
        ) >= 30, group_sizes.get(group)


def watchlist_sync_ranges(tables):
    loaded_dates = defaultdict(set)
    today = date(2024, 12, 30)
    for bar in tables.rows("stock_bars"):
        loaded_dates["stock", bar["code"]].add(bar["tran_date"])
    for quote in tables.rows("fund_quotes"):
        loaded_dates["fund", quote["code"]].add(parse_iso_date(quote["rpt_date"]))
    for kind, default in (("stock", date(2022, 1, 1)), ("fund", date(2022, 12, 31))):
        for code in _get_watchlist_codes(tables, kind):
            watermark = max(loaded_dates[kind, code] - {None}, default=default)
            start = watermark + timedelta(1)
            query_string = f"a={start.month - 1}&b={start.day}&c={start.year}&d=11&e=30&f=2024&s={quote_plus(code)}"
            if start <= today:
                yield kind, code, watermark, start, today, (
                    query_string if kind == "stock" else None
                )


def stock_daily_sync(tables):
    watchlist_codes = _get_watchlist_codes(tables, "stock")
    watermarks = {}
    bars = [
        bar
        for bar in tables.rows("stock_bars")
        if bar["code"] in watchlist_codes and bar["tran_date"]
    ]
    for bar in sorted(
        bars, key=lambda bar: (bar["fetched_on"], bar["tran_date"], bar["bar_no"])
    ):
        _, run_date, code, trade_date, *metrics = bar.values()
        if (
            watermarks.get(code, date((run_date - timedelta(730)).year, 1, 1))
            < trade_date
            <= run_date
        ):
            watermarks[code] = trade_date
            yield code, trade_date, run_date, *metrics


def fund_nav_sync(tables):
    watchlist_codes = _get_watchlist_codes(tables, "fund")
    latest_by_code = {}
    quotes = [
        quote
        for quote in tables.rows("fund_quotes")
        if quote["code"] in watchlist_codes
        if parse_iso_date(quote["rpt_date"])
        and re.fullmatch(DECIMAL, quote["quote_text"] or "")
    ]
    for quote in sorted(
        quotes,
        key=lambda quote: (quote["fetched_on"], quote["rpt_date"], quote["quote_no"]),
    ):
        code = quote["code"]
        run_date = quote["fetched_on"]
        report_date = parse_iso_date(quote["rpt_date"])
        amount = quote["quote_text"]
        watermark, last_nav = latest_by_code.get(
            code, (date((run_date - timedelta(730)).year, 12, 31), 1.0)
        )
        if report_date > watermark:
            is_income = quote["value_type"] == "revenue"
            latest_by_code[code] = report_date, (
                last_nav * (1 + float(amount) / 10000) if is_income else float(amount)
            )
            yield code, *latest_by_code[code], run_date


def job_dependency_waves(tables):
    parents = defaultdict(set)
    pending = set()
    failed = set()
    for row in tables.rows("job_status"):
        job = row["dt"], row["job_id"]
        parents[job] |= {(row["dt"], parent) for parent in row["parent_ids"] or []}
        if row["status"] not in (None, 1):
            (pending if row["status"] == 0 else failed).add(job)
    waves, scheduled = {}, set()
    while ready := {
        job
        for job in pending - scheduled
        if not parents[job] & failed and parents[job] & pending <= scheduled
    }:
        waves |= dict.fromkeys(ready, max(waves.values(), default=0) + 1)
        scheduled |= ready
    return [(*job, waves.get(job)) for job in pending]
