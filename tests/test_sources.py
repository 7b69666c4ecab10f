"""Sources with their own column names are bound to the declared tables."""

from __future__ import annotations

import pytest

from routemeter.sources.columns import bind_columns, bind_tables
from routemeter.sources.schemas import VISITS


def test_a_mapping_binds_names_types_and_absent_columns(spark):
    source = spark.createDataFrame([("x", "7", "Ana "), ("y", None, None)], "`obs.text` string, `Visita.Id` string, COLABORADOR string")
    bound = bind_columns(source, "visits", {"visit_id": "visita.id", "worker": "Colaborador"})
    assert bound.schema == VISITS
    assert [(r.visit_id, r.worker, r.leader, r.synced_at) for r in bound.collect()] == [(7, "Ana ", None, None), (None, None, None, None)]


def test_a_missing_or_unknown_column_is_named(spark):
    source = spark.createDataFrame([("L1", "X")], "chefe string, area string")
    with pytest.raises(ValueError, match="lider"):
        bind_columns(source, "leader_areas", {"leader": "lider", "area": "area"})
    with pytest.raises(ValueError, match="boss"):
        bind_columns(source, "leader_areas", {"boss": "chefe"})
    with pytest.raises(ValueError, match="leader"):
        bind_columns(source, "leader_areas")
    tables = bind_tables({"leader_areas": source}, {"leader_areas": {"leader": "chefe", "area": "area"}})
    assert [tuple(r) for r in tables.leader_areas.collect()] == [("L1", "X")]
