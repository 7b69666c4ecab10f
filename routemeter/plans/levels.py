"""When an area's adherence changed its level for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routemeter.functions.measures import measure
from routemeter.functions.predicates import is_done
from routemeter.operators.dimensions import with_area
from routemeter.operators.visits import on_route_visits, without_holidays
from routemeter.plans.inputs import Inputs

#: Least score of a cut. By chance alone, a series of steady days rarely has one of 13.
LEAST_SCORE = 13.0


def steady_stretches(hits: np.ndarray, rows: np.ndarray, least_score: float) -> Iterator[tuple[int, int]]:
    """(first, end) of the stretches of days between changes of the share of ``hits``.

    The cut that tells the two sides apart best is made if it is clear enough, and both sides
    are cut in the same way. Each side keeps at least a tenth of the rows."""
    waiting = [(0, len(rows))]
    while waiting:
        first, end = waiting.pop()
        h, n = hits[first:end].cumsum(), rows[first:end].cumsum()
        share = h[-1] / n[-1]
        at = np.flatnonzero((10 * n >= n[-1]) & (10 * (n[-1] - n) >= n[-1]) & (n < n[-1]))
        if len(at) and 0 < share < 1:
            h1, n1, h2, n2 = h[at], n[at], h[-1] - h[at], n[-1] - n[at]
            score = (h1 / n1 - h2 / n2) ** 2 / (share * (1 - share) * (1 / n1 + 1 / n2))
            best = int(score.argmax())
            if score[best] >= least_score:
                cut = first + int(at[best]) + 1
                waiting += [(cut, end), (first, cut)]
                continue
        yield first, end


def adherence_shifts(inp: Inputs, least_score: float = LEAST_SCORE) -> DataFrame:
    """area, first_day, last_day, done, planned, adherence_pct of every stretch of steady
    adherence. ``done`` counts planned visits only, so that it is a share of ``planned``.

    Visits are reduced to one row per area and day, so a group is as long as the calendar."""
    t, settings = inp.tables, inp.settings
    v = on_route_visits(t.visits, settings, inp.scope.bounds).where(F.col("visit_id").isNotNull())
    by_leader = v.groupBy("visit_day", "leader").agg(F.count_if(is_done(F.col("checkin_type"), settings)).alias("done"), F.count("*").alias("planned"))
    placed = with_area(without_holidays(by_leader, t.holidays, settings), t.leader_areas, settings, True, inp.area_map)
    days = placed.groupBy("area", "visit_day").agg(F.sum("done").alias("done"), F.sum("planned").alias("planned"))

    def cut(area: pd.DataFrame) -> pd.DataFrame:
        area = area.sort_values("visit_day")
        day, done, planned = (area[c].to_numpy() for c in ("visit_day", "done", "planned"))
        found = [(day[a], day[b - 1], done[a:b].sum(), planned[a:b].sum()) for a, b in steady_stretches(done, planned, least_score)]
        return pd.DataFrame(found, columns=["first_day", "last_day", "done", "planned"]).assign(area=area["area"].iloc[0])

    stretches = days.groupBy("area").applyInPandas(cut, "area string, first_day date, last_day date, done long, planned long")
    return stretches.select("area", "first_day", "last_day", *measure())
