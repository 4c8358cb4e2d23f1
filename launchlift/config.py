"""Parameters of one incrementality study.

All dates that the queries depend on live here, so that a new launch, a new
report week or a new target needs no code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class LaunchConfig:
    """Dates, bounds and targets of a launch study.

    ``launch`` must be a Monday: weekly buckets are Monday weeks and the report
    spine starts at the launch, so both must line up.
    """

    launch: dt.date = dt.date(2025, 8, 4)
    activity_since: str = "2025-01-01"
    activation_since: str = "2021-05-01"
    events_since: str = "2017-01-01"
    legacy_cutoff: dt.datetime = dt.datetime(2021, 8, 12)
    report_end: dt.date = dt.date(2026, 1, 4)
    target: int = 713894
    history_start: dt.date = dt.date(2025, 9, 1)
    history_end: dt.date = dt.date(2025, 12, 29)
    season_start: dt.date = dt.date(2023, 1, 1)
    season_end: dt.date = dt.date(2024, 12, 31)
    # ARIMA orders (p, d) of the regression errors, per activation type.
    arimax_orders: tuple[tuple[str, int, int], ...] = field(
        default=(("NP", 4, 1), ("PP", 2, 0))
    )

    def __post_init__(self) -> None:
        if self.launch.weekday() != 0:
            raise ValueError(f"launch {self.launch} is not a Monday")
        if self.report_end < self.launch:
            raise ValueError("report_end lies before the launch")

    @classmethod
    def for_run(cls, day: dt.date, **parameters) -> LaunchConfig:
        """The study as of a run on ``day``: reports end with the last complete week before it."""
        start, end = report_window(day)
        return cls(**{"report_end": end, "history_end": start} | parameters)

    @property
    def launch_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.launch, dt.time())

    @property
    def last_week(self) -> dt.date:
        """Monday of the week that holds ``report_end``."""
        return self.report_end - dt.timedelta(days=self.report_end.weekday())

    @property
    def report_start(self) -> dt.date:
        """Monday of the last report week."""
        return self.last_week

    def order_of(self, activation_type: str) -> tuple[int, int]:
        for name, p, d in self.arimax_orders:
            if name == activation_type:
                return p, d
        raise KeyError(activation_type)


def report_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the last complete week before ``as_of``."""
    start = as_of - dt.timedelta(days=as_of.weekday() + 7)
    return start, start + dt.timedelta(days=6)


DEFAULT = LaunchConfig()
