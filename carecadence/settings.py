"""Run parameters shared by every job.

A run is described by one frozen ``RunSettings`` value. Jobs never read the
clock: the run date and run time are parameters, so a job can be replayed or
backfilled for any day.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

CONF_PREFIX = "carecadence."


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one reminder run.

    ``as_of`` is the run date T in the local zone ``tz``; ``run_ts`` is the
    UTC instant the run starts. The code lists, stage bounds and cadences are
    the clinical schedule of the reminder service.
    """

    as_of: date = date(2024, 1, 29)
    template_id: str = "00f00000-c145-4145-aae1-3ad3b6aadae1"
    run_ts: datetime = datetime(2024, 1, 29, 1, 0, 0, tzinfo=timezone.utc)
    tz: str = "Asia/Jakarta"
    channel_id: str = "channel-1"
    language: str = "en"
    visit_weeks: int = 1
    lead_days: int = 1
    lookback_weeks: int = 41
    # LOINC: LMP start date; gestational age in weeks (two reporting codes).
    code_system: str = "http://loinc.org"
    lmp_codes: tuple[str, ...] = ("8665-2",)
    age_codes: tuple[str, ...] = ("11885-1", "11888-5")
    # Condition codes that close a pregnancy for reminder purposes.
    closing_codes: tuple[str, ...] = ("234234234", "86569001")
    # Visit-schedule bands: GA below 28, 36 and 41 weeks are stages 1, 2, 3,
    # reminded every 4, 2 and 1 weeks.
    stage_bounds: tuple[int, int, int] = (28, 36, 41)
    cadence_weeks: tuple[int, int, int] = (4, 2, 1)
    country_code: str = "62"
    source_domain: str = "example.org"
    name_key: str = "customer_name"
    report_day: date | None = None
    backfill_start: date = date(2024, 1, 22)
    backfill_end: date = date(2024, 2, 4)
    followup_days: int = 14
    effect_end: date = date(2024, 3, 31)
    # A pregnancy lasts 280 days; a start 287 days after another one belongs to the next.
    pregnancy_days: int = 280
    pregnancy_gap: int = 287
    late_days: int = 7
    disagreement_weeks: int = 4
    model_cutoff: date = date(2024, 3, 1)
    forecast_cutoff: date = date(2024, 3, 3)
    forecast_days: int = 28
    forecast_weeks: int = 4
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    # ---------------------------------------------------------------- derived
    @property
    def visit_floor(self) -> date:
        """Visits must fall strictly after this date."""
        return self.as_of - timedelta(days=7 * self.visit_weeks)

    @property
    def lmp_floor(self) -> date:
        """LMPs and closing conditions must fall strictly after this date."""
        return self.as_of - timedelta(days=7 * self.lookback_weeks)

    @property
    def next_visit(self) -> date:
        return self.as_of + timedelta(days=self.lead_days)

    @property
    def day(self) -> date:
        """Day whose gateway broadcasts are reconciled (defaults to T)."""
        return self.report_day or self.as_of

    @property
    def local_run_time(self) -> datetime:
        """``run_ts`` as a wall-clock time in ``tz``, without zone."""
        ts = self.run_ts if self.run_ts.tzinfo else self.run_ts.replace(tzinfo=timezone.utc)
        return ts.astimezone(ZoneInfo(self.tz)).replace(tzinfo=None)

    @property
    def run_key(self) -> str:
        """Idempotency key of a run: template, day and start time."""
        stamp = self.run_ts.strftime("%Y%m%dT%H%M%S")
        return f"{self.template_id}_{self.as_of.isoformat()}_{stamp}"

    def of_run(self, key: str) -> "RunSettings":
        """These settings with the template, day and start time that the run ``key`` had."""
        template, day, stamp = key.rsplit("_", 2)
        return self.replace(template_id=template, as_of=date.fromisoformat(day),
                            run_ts=datetime.strptime(stamp, "%Y%m%dT%H%M%S").replace(tzinfo=timezone.utc))

    def replace(self, **changes) -> "RunSettings":
        return dataclasses.replace(self, **changes)

    @classmethod
    def from_conf(cls, spark) -> "RunSettings":
        """Settings from ``carecadence.*`` session options over the defaults.

        Recognised options: ``as_of``, ``template_id``, ``run_ts`` (ISO, UTC),
        ``channel_id``, ``visit_weeks``, ``lead_days``, ``report_day``,
        ``backfill_start``, ``backfill_end``.
        """
        base = cls()

        def get(name):
            return spark.conf.get(CONF_PREFIX + name, None)

        changes = {}
        for name in ("as_of", "report_day", "backfill_start", "backfill_end"):
            if get(name):
                changes[name] = date.fromisoformat(get(name))
        for name in ("template_id", "channel_id", "tz", "source_domain"):
            if get(name):
                changes[name] = get(name)
        for name in ("visit_weeks", "lead_days"):
            if get(name):
                changes[name] = int(get(name))
        if get("run_ts"):
            ts = datetime.fromisoformat(get("run_ts"))
            changes["run_ts"] = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
        return dataclasses.replace(base, **changes)


def resolve(spark, settings: RunSettings | None) -> RunSettings:
    return settings if settings is not None else RunSettings.from_conf(spark)
