"""The tables, settings and run dates one plan works on, with its shared bases.

The daily team and store counts are built once per ``Inputs`` and reused by
every section of a report, so one action scans the visit table once per base
(Spark also reuses the identical shuffle exchanges inside one plan).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemeter.operators.periods import (
    ALL_PERIODS,
    as_date,
    period_table,
    rollup,
    run_dates_between,
    visit_bounds,
)
from routemeter.operators.visits import (
    Bounds,
    daily_counts,
    daily_store_counts,
    daily_team_and_store_counts,
    daily_team_counts,
    holiday_days,
)
from routemeter.settings import DEFAULT_SETTINGS, Settings
from routemeter.sources.storage import shared_dir
from routemeter.sources.tables import Tables


@dataclass(frozen=True)
class Scope:
    """Run dates to report on; ``bounds`` and ``n_run_dates`` are known when the
    dates come from parameters rather than from data."""

    run_dates: DataFrame
    bounds: Bounds | None = None
    n_run_dates: int | None = None


def scope_between(spark: SparkSession, first: date | str, last: date | str | None = None) -> Scope:
    first = as_date(first)
    last = as_date(last) if last is not None else first
    return Scope(
        run_dates_between(spark, first, last),
        visit_bounds(first, last),
        (last - first).days + 1,
    )


def scope_of(run_dates: DataFrame) -> Scope:
    """Run dates taken from data (for example the dates of delivery receipts).

    One scalar aggregate gives their first and last date, from which the visit-day
    range (pushed to the scan) and a bound on the number of run dates follow."""
    dates = run_dates.select("run_date").where(F.col("run_date").isNotNull()).distinct()
    first, last = dates.agg(F.min("run_date"), F.max("run_date")).first()
    if first is None:
        return Scope(dates, (date(1970, 1, 1), date(1970, 1, 1)), 0)
    return Scope(dates, visit_bounds(first, last), (last - first).days + 1)


@dataclass
class Inputs:
    """Inputs of one plan.

    ``shared`` builds a derived table once, so that every section reads the same
    DataFrame. With ``materialize`` (for jobs with many sections, such as the
    reports and the outbox) each shared table, all small aggregates, is written
    once with a reliable ``checkpoint`` to the session's checkpoint folder: the
    visit table is scanned once per base instead of once per section, later
    sections plan over small leaves, and a lost executor does not send the job
    back to the fact table.
    """

    tables: Tables
    scope: Scope
    settings: Settings = field(default_factory=lambda: DEFAULT_SETTINGS)
    materialize: bool = False
    # Shared tables written with a checkpoint when materializing: the daily bases
    # and the figure tables that several sections read.
    checkpointed: frozenset = frozenset({"bases", "overall", "area", "area_worker", "units"})
    _memo: dict = field(default_factory=dict, repr=False)

    def periods(self, periods: tuple[str, ...] = ALL_PERIODS) -> DataFrame:
        return self.shared(("periods", periods), lambda: period_table(self.scope.run_dates, periods), keep=False)

    def rollup(self, daily: DataFrame, periods: tuple[str, ...], keys: list[str]) -> DataFrame:
        """``operators.periods.rollup`` over this plan's run dates."""
        return rollup(daily, self.periods(periods), keys, self.settings, self.scope.n_run_dates)

    def shared(self, key: tuple, build: Callable[[], DataFrame], keep: bool = True) -> DataFrame:
        if key not in self._memo:
            df = build()
            if self.materialize and keep and key[0] in self.checkpointed:
                shared_dir(df.sparkSession)
                df = df.checkpoint(eager=True)
            self._memo[key] = df
        return self._memo[key]

    @property
    def bases(self) -> DataFrame:
        """Both daily bases from one scan (see ``daily_team_and_store_counts``)."""
        t = self.tables
        return self.shared(
            ("bases",),
            lambda: daily_team_and_store_counts(
                t.visits, t.holidays, self.settings, self.scope.bounds, self.holiday_days
            ),
        )

    @property
    def team(self) -> DataFrame:
        """visit_day, leader, worker (as stored), done, planned."""
        if self.materialize:
            return self.shared(("team",), lambda: self._from_bases("team", ["leader", "worker"]), keep=False)
        t = self.tables
        return self.shared(
            ("team",),
            lambda: daily_team_counts(t.visits, t.holidays, self.settings, self.scope.bounds, self.holiday_days),
        )

    @property
    def stores(self) -> DataFrame:
        """visit_day, customer_code, done, planned."""
        if self.materialize:
            return self.shared(("stores",), lambda: self._from_bases("store", ["customer_code"]), keep=False)
        t = self.tables
        return self.shared(
            ("stores",),
            lambda: daily_store_counts(t.visits, t.holidays, self.settings, self.scope.bounds, self.holiday_days),
        )

    def _from_bases(self, base: str, keys: list[str]) -> DataFrame:
        return self.bases.where(F.col("base") == base).select("visit_day", *keys, "done", "planned")

    def _coarser(self, key: str, keys: list[str]) -> DataFrame:
        """Daily counts by fewer keys: summed from the shared team counts when those
        are materialized, else counted from the visits reading only the needed columns."""

        def build() -> DataFrame:
            if self.materialize:
                return self.team.groupBy("visit_day", *keys).agg(
                    F.sum("done").alias("done"), F.sum("planned").alias("planned")
                )
            t = self.tables
            cols = {k: F.col(k) for k in keys}
            return daily_counts(t.visits, t.holidays, self.settings, cols, self.scope.bounds, self.holiday_days)

        return self.shared((key,), build, keep=False)

    @property
    def leader_days(self) -> DataFrame:
        """visit_day, leader (as stored), done, planned."""
        return self._coarser("leader_days", ["leader"])

    @property
    def days(self) -> DataFrame:
        """visit_day, done, planned."""
        return self._coarser("days", [])

    @property
    def holiday_days(self) -> DataFrame:
        """Distinct holiday dates; within a known visit-day range, only those in it."""

        def build() -> DataFrame:
            days = holiday_days(self.tables.holidays)
            if self.scope.bounds is None:
                return days
            lo, hi = self.scope.bounds
            return days.where((F.col("visit_day") >= F.lit(lo)) & (F.col("visit_day") < F.lit(hi)))

        return self.shared(("holiday_days",), build, keep=False)

    @property
    def area_map(self) -> DataFrame:
        """leader, area label, weight (see ``area_mapping``)."""
        from routemeter.operators.dimensions import area_mapping

        return self.shared(("area_map",), lambda: area_mapping(self.tables.leader_areas, self.settings), keep=False)
