"""Rendered report texts: general, area and board, one row per report.

A report is an ordered string aggregation over scorecard rows; titles and
labels come from the period table. Sections keep their own alignment rules:
areas appear when they have a row in the short period, units when they have a
row in either period, workers when they had planned visits on the reference day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routemeter.functions.measures import banded_pct_text, pct_text
from routemeter.operators.text import ordered_join
from routemeter.plans import adherence, scorecards
from routemeter.plans.inputs import Inputs
from routemeter.wording import ReportOptions

BLOCK_SEP = "\n\n"


def _line(words: tuple[str, str], short_text: Column, month_text: Column, colon: bool) -> Column:
    sep = ": " if colon else " "
    return F.concat(F.lit(words[0] + sep), short_text, F.lit(f"  |  {words[1]}{sep}"), month_text)


def _item(name: Column, words: tuple[str, str]) -> Column:
    """'- name:' and its figure line."""
    return F.concat(F.lit("- "), name, F.lit(":\n"), _line(words, F.col("short_text"), F.col("month_text"), colon=False))


def _labels(inp: Inputs, short: str) -> DataFrame:
    """run_date, short label, month label, overall short and month percentages."""
    o = adherence.overall(inp, (short, "month"))
    s = o.where(F.col("period") == short).select(
        "run_date", F.col("label").alias("short_label"), F.col("adherence_pct").alias("short_pct")
    )
    m = o.where(F.col("period") == "month").select(
        "run_date", F.col("label").alias("month_label"), F.col("adherence_pct").alias("month_pct")
    )
    return s.join(m, "run_date")


def _section(blocks: DataFrame, keys: list[str], name: str) -> DataFrame:
    """keys, name: the section's blocks joined in position order."""
    return blocks.groupBy(*keys).agg(
        ordered_join([F.col("position")], F.col("block"), BLOCK_SEP).alias(name)
    )


def _two_period_report(inp: Inputs, short: str, options: ReportOptions) -> DataFrame:
    board = short == "week"
    say = inp.settings.wording
    words = (say.week if board else say.day, options.month_title or say.month)
    df = _labels(inp, short)
    month = F.concat(F.lit(words[1] + " "), F.col("month_label"))
    both = F.concat(F.lit(words[0] + " "), F.col("short_label"), F.lit(" | "), month)

    def heading(title: str, periods: Column) -> Column:
        return F.concat(F.lit(title + " ("), periods, F.lit(")"))

    blocks = [
        F.lit(say.title + "\n"),
        heading(say.overall, both),
        _line(
            (say.last_week if board else say.day, words[1]),
            pct_text(F.col("short_pct")),
            banded_pct_text(F.col("month_pct")),
            colon=True,
        ),
    ]
    if options.areas:
        cards = scorecards.area_scorecard(inp, short).withColumn("block", _item(F.col("area"), words))
        df = df.join(_section(cards, ["run_date"], "areas"), "run_date", "left")
        title = options.areas_title or say.areas
        blocks += [F.lit(title) if board else heading(title, both), F.col("areas")]
    if options.units:
        cards = scorecards.unit_scorecard(inp, short, use_chains=not board).withColumn("block", _item(F.col("unit"), words))
        df = df.join(_section(cards, ["run_date"], "units"), "run_date", "left")
        title = options.units_title or (say.board_units if board else say.units)
        blocks += [heading(title, both if board else month), F.coalesce(F.col("units"), F.lit(say.no_units))]
    # concat_ws leaves out a section without blocks, with its separator
    return df.select("run_date", F.concat(F.concat_ws(BLOCK_SEP, *blocks), F.lit("\n")).alias("text"))


def general_report(inp: Inputs, options: ReportOptions = ReportOptions()) -> DataFrame:
    """run_date, text: overall, areas and key groups and chains, day against month."""
    return _two_period_report(inp, "day", options)


def board_report(inp: Inputs, options: ReportOptions = ReportOptions()) -> DataFrame:
    """run_date, text: overall, areas and key groups, previous week against month."""
    return _two_period_report(inp, "week", options)


def area_reports(inp: Inputs, areas: DataFrame | None = None) -> DataFrame:
    """run_date, area, text: the area total and its workers, day against month.

    One report per (run_date, area) in ``areas``, by default every area with a
    named worker in the day or month figures."""
    if areas is None:
        areas = adherence.area_has_workers(inp)
    totals = adherence.by_area(inp, ("day", "month"))
    day = totals.where(F.col("period") == "day").select("run_date", "area", F.col("adherence_pct").alias("short_pct"))
    month = totals.where(F.col("period") == "month").select(
        "run_date", "area", F.col("adherence_pct").alias("month_pct")
    )
    say = inp.settings.wording
    words = (say.day, say.month)
    workers = scorecards.worker_scorecard(inp).withColumn("block", _item(F.col("worker"), words))
    df = (
        areas.join(day, ["run_date", "area"], "left")
        .join(month, ["run_date", "area"], "left")
        .join(_section(workers, ["run_date", "area"], "workers"), ["run_date", "area"], "left")
    )
    area = F.col("area")
    text = F.concat(
        F.lit(say.area_title),
        area,
        F.lit("\n" + BLOCK_SEP + say.area_overall),
        area,
        F.lit(BLOCK_SEP),
        _line(words, pct_text(F.col("short_pct")), banded_pct_text(F.col("month_pct")), colon=True),
        F.lit(BLOCK_SEP + say.workers + BLOCK_SEP),
        F.coalesce(F.col("workers"), F.lit(say.no_workers)),
        F.lit("\n"),
    )
    return df.select("run_date", "area", text.alias("text"))
