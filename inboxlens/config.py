"""Run parameters of the daily email report.

Operators never read the clock: every instant they need (report period, the
moment the report is taken, time zones) comes from a :class:`ReportConfig`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

UTC = timezone.utc


@dataclass(frozen=True)
class MetricNames:
    """Event type names of the marketing account, matched exactly (case and spaces count)."""

    received: str = "Received Email"
    opened: str = "Opened Email"
    clicked: str = "Clicked Email"
    bounced: str = "Bounced Email"
    dropped: str = "Dropped Email"
    spam: str = "Marked Email as Spam"
    viewed_product: str = "Viewed Product"
    active_on_site: str = "Active on Site"
    placed_order: str = "Placed Order"
    subscribed: str = "Subscribed to List"
    unsubscribed: str = "Unsubscribed from List"

    def all(self) -> list[str]:
        return [
            self.received,
            self.opened,
            self.clicked,
            self.bounced,
            self.dropped,
            self.spam,
            self.viewed_product,
            self.active_on_site,
            self.placed_order,
            self.subscribed,
            self.unsubscribed,
        ]

    def event_counter_names(self) -> list[str]:
        """Names whose events feed the event counters (the two list names only gate profile counters)."""
        return self.all()[:9]


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run.

    ``start``/``end`` bound the report period (half open, UTC instants).
    ``focus_message_id`` limits deliveries and opens to one campaign message;
    ``None`` means every message. ``as_of`` is the instant the report is taken:
    its local date in ``report_tz`` labels the report and its local midnight
    is the subscriber cutoff. Monthly cells are calendar months in ``bucket_tz``
    (UTC).
    """

    start: datetime = datetime(2023, 12, 1, tzinfo=UTC)
    end: datetime = datetime(2024, 4, 30, tzinfo=UTC)
    focus_message_id: str | None = None
    segment_name: str = "All Subscribers Segment"
    as_of: datetime = datetime(2024, 4, 30, 16, 57, tzinfo=UTC)
    report_tz: str = "Asia/Bangkok"
    bucket_tz: str = "UTC"
    names: MetricNames = field(default_factory=MetricNames)

    def with_as_of(self, as_of: datetime) -> "ReportConfig":
        return replace(self, as_of=as_of)

    @property
    def local_report_day(self) -> date:
        return self.as_of.astimezone(ZoneInfo(self.report_tz)).date()

    @property
    def cutoff(self) -> datetime:
        """Local midnight (in ``report_tz``) of the day holding ``as_of``, as a UTC instant."""
        return local_midnight(self.local_report_day, self.report_tz)

    @property
    def date_label(self) -> str:
        """The report date as written in the history table: ``MM-dd-yyyy``."""
        return self.local_report_day.strftime("%m-%d-%Y")

    def months(self) -> list[date]:
        """First days of the calendar months that the report period touches."""
        first = self.start.astimezone(UTC).date().replace(day=1)
        last = (self.end.astimezone(UTC) - timedelta(microseconds=1)).date()
        out = []
        d = first
        while d <= last:
            out.append(d)
            d = (d.replace(day=28) + timedelta(days=4)).replace(day=1)
        return out


def local_midnight(day: date, tz: str) -> datetime:
    """The UTC instant at which ``day`` starts in zone ``tz``."""
    return datetime.combine(day, time(0), tzinfo=ZoneInfo(tz)).astimezone(UTC)


def local_time(day: date, hour: int, minute: int, tz: str) -> datetime:
    """The UTC instant of a wall-clock time on ``day`` in zone ``tz``."""
    return datetime.combine(day, time(hour, minute), tzinfo=ZoneInfo(tz)).astimezone(UTC)


DEFAULT_CONFIG = ReportConfig()
