"""Run context: the one instant, zone and environment a job run works from.

Operators never read the clock.  A run is described once and every date or
stamp a job writes (process date, file stamp, audit time) is derived from it.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scheduled instant of the daily run the registered jobs describe, and the
# zone partner files and audit columns are stamped in.
DEFAULT_RUN_INSTANT = "2026-11-16T17:00:00+00:00"
DEFAULT_ZONE = "America/New_York"
DEFAULT_ENV = "prod"
# User id written into audit columns by batch jobs.
SYSTEM_USER_ID = -1


def wall_clock(time: _dt.datetime) -> Column:
    """A date-time without zone as TIMESTAMP_NTZ; as text, so the driver's own zone can't shift it."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class RunContext:
    """Instant (UTC), display zone, environment name and audit user of a run."""

    instant: _dt.datetime
    zone: str = DEFAULT_ZONE
    env: str = DEFAULT_ENV
    user_id: int = SYSTEM_USER_ID
    run_id: int = 0

    @staticmethod
    def at(iso_instant: str = DEFAULT_RUN_INSTANT, **kwargs) -> "RunContext":
        instant = _dt.datetime.fromisoformat(iso_instant)
        if instant.tzinfo is None:
            instant = instant.replace(tzinfo=_dt.timezone.utc)
        return RunContext(instant=instant.astimezone(_dt.timezone.utc), **kwargs)

    @property
    def local_time(self) -> _dt.datetime:
        """The instant as wall-clock time in the run zone, without zone."""
        return self.instant.astimezone(ZoneInfo(self.zone)).replace(tzinfo=None)

    @property
    def run_date(self) -> _dt.date:
        return self.local_time.date()

    @property
    def file_stamp(self) -> str:
        return self.local_time.strftime("%Y%m%d_%H%M%S")

    def run_date_col(self) -> Column:
        return F.lit(self.run_date)

    def local_ts_col(self) -> Column:
        """Audit timestamp: local wall-clock time as TIMESTAMP_NTZ."""
        return wall_clock(self.local_time)

    def user_col(self) -> Column:
        return F.lit(self.user_id).cast("bigint")


def default_run() -> RunContext:
    return RunContext.at(DEFAULT_RUN_INSTANT)
