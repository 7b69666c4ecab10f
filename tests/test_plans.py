"""Plan checks: filters and columns reach the scan, no Python runs per row, and
jobs with many sections scan the visit table once."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from routemeter import jobs
from routemeter.plans.inputs import Inputs, scope_between
from routemeter.settings import Settings
from routemeter.sources.tables import load_tables

from tables import visit


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _visit_scans(text: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and "visit_ts" in b]


def test_date_range_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(jobs.area_adherence(spark, sf001))
    scans = _visit_scans(text)
    assert len(scans) == 1
    assert "GreaterThanOrEqual(visit_ts,2026-11-01T00:00)" in scans[0]
    assert "LessThan(visit_ts,2026-11-23T00:00)" in scans[0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scans[0]).group(1)
    assert "point_of_sale" not in schema and "synced_at" not in schema and "worker" not in schema


def test_no_python_evaluation(spark, sf001):
    for name in ["area_adherence", "key_unit_adherence", "worker_scorecard", "leader_roster", "repeated_visit_ids"]:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_dimensions_are_broadcast(spark, sf001):
    text = plan_text(jobs.area_adherence(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_both_daily_bases_come_from_one_scan(spark, sf001):
    inp = Inputs(load_tables(spark, sf001), scope_between(spark, "2026-11-23"), Settings())
    text = plan_text(inp.bases)
    assert len(_visit_scans(text)) == 1
    assert "Expand" in text


def test_delivery_results_read_no_messages_of_a_rebuilt_outbox(spark, sf0001):
    box, _, _ = jobs._sent_items(spark, sf0001, None, Settings())
    text = plan_text(box.select("run_date", "seq", "phone"))
    assert re.search(r"ReadSchema: (.*)", text).group(1) == "struct<seq:int,phone:string>"
