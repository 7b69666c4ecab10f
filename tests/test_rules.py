"""Counting rules on small hand-made tables, one case per rule."""

from __future__ import annotations

from decimal import Decimal

from routemeter.plans import adherence, reports, scorecards, units
from routemeter.plans.inputs import Inputs, scope_between
from routemeter.settings import Settings

from tables import D, make_tables, visit

RUN = "2026-11-24"  # Tuesday: day 11-23, month 11-01 .. 11-24
DAY = "2026-11-23"


def _inputs(spark, run=RUN, settings=None, **rows):
    return Inputs(make_tables(spark, **rows), scope_between(spark, run), settings or Settings())


def _fig(df, *keys):
    return {tuple(r[k] for k in keys): (r.done, r.planned, r.adherence_pct) for r in df.collect()}


def test_counts_are_independent_and_repeats_count(spark):
    v = [
        visit(None, DAY),  # done but not planned
        visit(1, DAY),
        visit(1, DAY),  # exact repeat counts again
        visit(2, DAY, checkin="GPS"),
        visit(3, DAY, off="Sim"),  # off route
        visit(4, DAY, off=""),  # empty flag is off route
        visit(5, DAY, off=None),  # NULL flag is on route
        visit(6, None),  # no timestamp
    ]
    inp = _inputs(spark, visits=v)
    got = _fig(adherence.overall(inp, ("day",)), "period")
    assert got == {("day",): (4, 4, Decimal("100.00"))}


def test_no_visits_gives_zero_rows_per_period(spark):
    got = _fig(adherence.overall(_inputs(spark)), "period")
    assert got == {("day",): (0, 0, None), ("week",): (0, 0, None), ("month",): (0, 0, None)}


def test_holiday_listed_twice_does_not_multiply(spark):
    v = [visit(1, DAY), visit(2, "2026-11-20")]
    h = [(D(2026, 11, 20), "x"), (D(2026, 11, 20), "x")]
    got = _fig(adherence.overall(_inputs(spark, visits=v, holidays=h), ("month",)), "period")
    assert got == {("month",): (1, 1, Decimal("100.00"))}


def test_leader_in_two_areas_counts_in_both_and_unmapped_is_unknown(spark):
    v = [visit(1, DAY, leader="L1"), visit(2, DAY, leader="L2", checkin=None), visit(3, DAY, leader="L1 ")]
    la = [("L1", "Trad"), ("L1", " Filial "), ("L3", None)]
    got = _fig(adherence.by_area(_inputs(spark, visits=v, leader_areas=la), ("day",)), "area")
    assert got == {
        ("Trad",): (1, 1, Decimal("100.00")),
        ("Filial",): (1, 1, Decimal("100.00")),
        ("Não Identificada",): (1, 2, Decimal("50.00")),
    }


def test_repeated_area_row_counts_twice(spark):
    v = [visit(1, DAY)]
    la = [("L1", "Trad"), ("L1", "Trad "), ("L1", "Trad")]
    got = _fig(adherence.by_area(_inputs(spark, visits=v, leader_areas=la), ("day",)), "area")
    assert got == {("Trad",): (3, 3, Decimal("100.00"))}


def test_unknown_area_is_asymmetric(spark):
    v = [visit(1, DAY, leader="L9", worker="Zé"), visit(2, DAY, leader="L3", worker="Bia")]
    la = [("L3", None)]
    inp = _inputs(spark, visits=v, leader_areas=la)
    total = _fig(adherence.single_area(inp, "Não Identificada", ("day",)), "area")
    assert total == {("Não Identificada",): (2, 2, Decimal("100.00"))}
    workers = _fig(adherence.by_area_worker(inp, ("day",)), "area", "worker")
    assert workers == {("Não Identificada", "Bia"): (1, 1, Decimal("100.00"))}


def test_single_area_always_has_its_periods(spark):
    got = _fig(adherence.single_area(_inputs(spark), "Trad"), "period", "area")
    assert got == {("day", "Trad"): (0, 0, None), ("month", "Trad"): (0, 0, None)}


def test_worker_names_are_trimmed_before_grouping(spark):
    v = [visit(1, DAY, worker="Ana "), visit(2, DAY, worker=" Ana"), visit(3, DAY, worker="   "), visit(4, DAY, worker="ana")]
    got = _fig(adherence.by_leader_worker(_inputs(spark, visits=v), ("day",)), "worker")
    assert got == {("Ana",): (2, 2, Decimal("100.00")), (None,): (1, 1, Decimal("100.00")), ("ana",): (1, 1, Decimal("100.00"))}


def test_shared_unit_name_counts_once_per_branch(spark):
    v = [visit(1, DAY, pos="10 - LOJA"), visit(2, DAY, pos="SEM CODIGO", checkin=None)]
    cg = [(10, "Rede Tucano"), (10, "Grupo Mandacaru"), (10, "Grupo Mandacaru"), (99999, "Cliente Sem Cadastro")]
    cc = [(10, 17), (10, 999), (10, None)]
    ch = [(17, "Rede Tucano")]
    inp = _inputs(spark, visits=v, customer_groups=cg, customer_chains=cc, chains=ch)
    got = _fig(units.key_units(inp, ("day",)), "unit")
    assert got == {
        ("Rede Tucano",): (2, 2, Decimal("100.00")),
        ("Grupo Mandacaru",): (2, 2, Decimal("100.00")),
        ("Cliente Sem Cadastro",): (0, 1, Decimal("0.00")),
    }
    empty = Settings(key_groups=(), key_chains=())
    inp2 = Inputs(inp.tables, inp.scope, empty)
    assert units.key_units(inp2, ("day",)).count() == 0


def test_workers_sort_by_lower_case_then_code_point(spark):
    names = ["Zeca", "Érica", "ana", "Bia", "bia"]
    v = [visit(i, DAY, worker=n) for i, n in enumerate(names)]
    la = [("L1", "Trad")]
    card = scorecards.worker_scorecard(_inputs(spark, visits=v, leader_areas=la))
    order = [r.worker for r in card.orderBy("position").collect()]
    assert order == ["ana", "Bia", "bia", "Zeca", "Érica"]


def test_area_order_prefers_configured_areas(spark):
    areas = ["Atacado", "trad", "Filial", "Centro Norte", "bahia"]
    v = [visit(i, DAY, leader=f"L{i}") for i in range(len(areas))]
    la = [(f"L{i}", a) for i, a in enumerate(areas)]
    card = scorecards.area_scorecard(_inputs(spark, visits=v, leader_areas=la))
    assert [r.area for r in card.orderBy("position").collect()] == ["Centro Norte", "Filial", "trad", "Atacado", "bahia"]


def test_general_report_text(spark):
    v = [visit(1, DAY), visit(2, DAY, checkin=None), visit(3, "2026-11-10", leader="L2")]
    la = [("L1", "Trad"), ("L2", "Atacado")]
    cg = [(10, "Grupo Jatobá")]
    inp = _inputs(spark, visits=v, leader_areas=la, customer_groups=cg)
    text = reports.general_report(inp).collect()[0].text
    assert text == (
        "📊 Relatório Merchandising\n\n\n"
        "Aderência ao Roteiro Geral (Ontem 23/11 | Mês 11)\n\n"
        "Ontem: 50.0%  |  Mês: 66.7% ❌\n\n"
        "📍 Aderência ao Roteiro por Área (Ontem 23/11 | Mês 11)\n\n"
        "- Trad:\nOntem 50.0%  |  Mês 50.0% ❌\n\n"
        "🏪 Grupos/Redes Importantes (Mês 11)\n\n"
        "- Grupo Jatobá:\nOntem 50.0%  |  Mês 66.7% ❌\n"
    )


def test_empty_report_sections(spark):
    inp = _inputs(spark, "2026-11-23")
    general = reports.general_report(inp).collect()[0].text
    assert general.endswith(
        "📍 Aderência ao Roteiro por Área (Ontem 21/11 | Mês 11)\n\n"
        "🏪 Grupos/Redes Importantes (Mês 11)\n\nSem dados no período.\n"
    )
    assert "Ontem: —  |  Mês: —" in general
    board = reports.board_report(inp).collect()[0].text
    assert board.startswith("📊 Relatório Merchandising\n\n\nAderência ao Roteiro Geral (Semana 16/11 a 21/11 | Mês 11)")
    assert "Semana Anterior: —  |  Mês: —" in board


def test_area_report_lists_only_workers_planned_on_the_day(spark):
    v = [
        visit(1, DAY, worker="Zeca"),
        visit(None, DAY, worker="Bia"),  # on the day, but nothing planned
        visit(3, "2026-11-10", worker="Caio"),  # month only
    ]
    la = [("L1", "Trad")]
    rows = reports.area_reports(_inputs(spark, visits=v, leader_areas=la)).collect()
    assert [(r.area, r.text) for r in rows] == [
        (
            "Trad",
            "📊 Relatório Merchan - Trad\n\n\nAderência ao Roteiro Trad\n\n"
            "Ontem: 200.0%  |  Mês: 150.0% ✅\n\n👥 Colaboradores (ordem alfabética)\n\n"
            "- Zeca:\nOntem 100.0%  |  Mês 100.0% ✅\n",
        )
    ]
    month_only = [visit(3, "2026-11-10", worker="Caio")]
    text = reports.area_reports(_inputs(spark, visits=month_only, leader_areas=la)).collect()[0].text
    assert text.endswith("👥 Colaboradores (ordem alfabética)\n\nSem colaboradores com visitas planejadas ontem.\n")


def test_optional_leader_and_area_filters(spark):
    from routemeter import jobs
    from conftest import data_dir

    d = data_dir("sf0.01")
    all_rows = jobs.area_worker_adherence(spark, d).collect()
    some = jobs.area_worker_adherence(spark, d, area="Trad").collect()
    from collections import Counter

    assert some and Counter(some) == Counter(r for r in all_rows if r.area == "Trad")
    leader = next(r.leader for r in jobs.leader_worker_adherence(spark, d).collect() if r.leader)
    one = jobs.leader_worker_adherence(spark, d, leader=leader).collect()
    assert one and {r.leader for r in one} == {leader}
