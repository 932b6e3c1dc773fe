"""Command line: run the daily report jobs with spark-submit or ``python -m inboxlens``.

    python -m inboxlens counters --tables /data/export
    python -m inboxlens refresh  --tables /data/export --history /data/report_history --as-of 2024-04-30T16:57:00Z
    python -m inboxlens backfill --tables /data/export --history /data/report_history --first 2024-04-01 --last 2024-04-30
    python -m inboxlens ingest   --tables /data/export --clean /data/clean_events --quarantine /data/event_quarantine

``--history``, ``--clean`` and ``--quarantine`` name versioned tables; each run
publishes a new version. ``--focus-message`` limits deliveries and opens to one
campaign message. The report is taken now unless ``--as-of`` gives another instant;
``--start`` and ``--end`` (days, end exclusive), ``--segment`` and ``--zone`` set the
report period, the subscriber segment and the report's time zone. With ``--clean``
the counters read an ingested clean table instead of the raw export.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from inboxlens.config import ReportConfig, local_time
from inboxlens.operators.backfill import backfill_batches
from inboxlens.operators.history import refresh
from inboxlens.operators.ingest import ingest_events
from inboxlens.operators.joins import apply_adaptive_settings
from inboxlens.plans.reporting import counter_summary, counter_summary_from_clean, kpi_report, kpi_report_from_clean
from inboxlens.sources.tables import Tables
from inboxlens.sources.versioned import VersionedTable


def _config(args: argparse.Namespace) -> ReportConfig:
    """The report settings of the command line. An ``--as-of`` without a zone is local time of the report zone."""
    config = ReportConfig(focus_message_id=args.focus_message)
    config = replace(config, report_tz=args.zone or config.report_tz, segment_name=args.segment or config.segment_name)
    for name in ("start", "end"):
        day = getattr(args, name)
        if day is not None:
            config = replace(config, **{name: datetime.combine(day, time(), UTC)})
    as_of = datetime.fromisoformat(args.as_of) if args.as_of else datetime.now(UTC)
    return config.with_as_of(as_of if as_of.tzinfo else as_of.replace(tzinfo=ZoneInfo(config.report_tz)))


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="inboxlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("counters", "report", "refresh", "backfill", "ingest"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding the exported Parquet tables")
        p.add_argument("--focus-message", default=None)
        p.add_argument("--as-of", default=None, help="ISO instant the report is taken (default: now)")
        p.add_argument("--start", default=None, type=date.fromisoformat, help="first day of the report period")
        p.add_argument("--end", default=None, type=date.fromisoformat, help="day after the report period")
        p.add_argument("--segment", default=None, help="name of the subscriber segment")
        p.add_argument("--zone", default=None, help="time zone of report dates")
        if name in ("counters", "report", "refresh"):
            p.add_argument("--clean", default=None, help="versioned clean event table to read instead of the raw export")
        if name in ("refresh", "backfill"):
            p.add_argument("--history", required=True, help="versioned report history table")
        if name == "backfill":
            p.add_argument("--first", required=True, type=date.fromisoformat)
            p.add_argument("--last", required=True, type=date.fromisoformat)
        if name == "ingest":
            p.add_argument("--clean", required=True)
            p.add_argument("--quarantine", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"inboxlens-{args.command}").getOrCreate()
    apply_adaptive_settings(spark)
    config = _config(args)
    t = Tables(spark, args.tables)
    clean = VersionedTable(spark, args.clean).current() if args.command in ("counters", "report", "refresh") and args.clean else None
    if args.command == "counters":
        row = counter_summary_from_clean(spark, args.tables, clean, config) if clean else counter_summary(spark, args.tables, config)
        row.show(truncate=False, vertical=True)
    elif args.command in ("report", "refresh"):
        report = kpi_report_from_clean(spark, args.tables, clean, config) if clean else kpi_report(spark, args.tables, config)
        if args.command == "report":
            report.show(truncate=False)
        else:
            refresh(VersionedTable(spark, args.history), report)
    elif args.command == "backfill":
        day_config = config.with_as_of(local_time(args.first, 23, 57, config.report_tz))
        batches = backfill_batches(t.events, t.catalog, t.profiles, t.segments, t.members, day_config, args.first, args.last)
        refresh(VersionedTable(spark, args.history), batches)
    elif args.command == "ingest":
        ingest_events(t.events, t.catalog, VersionedTable(spark, args.clean), VersionedTable(spark, args.quarantine))


if __name__ == "__main__":
    main()
