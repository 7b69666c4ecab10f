"""Report sections can be switched off, and every title and word replaced."""

from __future__ import annotations

from routemeter.plans import reports
from routemeter.plans.inputs import Inputs, scope_between
from routemeter.settings import Settings
from routemeter.wording import ReportOptions, Wording

from tables import make_tables, visit


def _inputs(spark, run_date, settings=Settings()):
    v = [visit(1, "2026-11-21", pos="7-A"), visit(2, "2026-11-20", checkin=None, pos="7-A")]
    tables = make_tables(spark, visits=v, leader_areas=[("L1", "Trad")], customer_groups=[(7, "Grupo Jatobá")])
    return Inputs(tables, scope_between(spark, run_date), settings)


def _text(report):
    return report.first().text


def test_default_texts(spark):
    inp = _inputs(spark, "2026-11-23")
    assert _text(reports.general_report(inp)) == (
        "📊 Relatório Merchandising\n\n\nAderência ao Roteiro Geral (Ontem 21/11 | Mês 11)\n\n"
        "Ontem: 100.0%  |  Mês: 50.0% ❌\n\n"
        "📍 Aderência ao Roteiro por Área (Ontem 21/11 | Mês 11)\n\n- Trad:\nOntem 100.0%  |  Mês 50.0% ❌\n\n"
        "🏪 Grupos/Redes Importantes (Mês 11)\n\n- Grupo Jatobá:\nOntem 100.0%  |  Mês 50.0% ❌\n"
    )
    board = _text(reports.board_report(inp))
    assert "\n\nSemana Anterior: 50.0%  |  Mês: 50.0% ❌\n\n📍 Aderência ao Roteiro por Área\n\n- Trad:\nSemana 50.0%" in board


def test_sections_and_titles_follow_the_options(spark):
    inp = _inputs(spark, "2026-11-23")
    cut = ReportOptions(areas=False, units_title="Chave", month_title="Acumulado")
    assert _text(reports.general_report(inp, cut)) == (
        "📊 Relatório Merchandising\n\n\nAderência ao Roteiro Geral (Ontem 21/11 | Acumulado 11)\n\n"
        "Ontem: 100.0%  |  Acumulado: 50.0% ❌\n\n"
        "Chave (Acumulado 11)\n\n- Grupo Jatobá:\nOntem 100.0%  |  Acumulado 50.0% ❌\n"
    )
    board = _text(reports.board_report(inp, ReportOptions(units=False, areas_title="Áreas")))
    assert board.endswith("\n\nÁreas\n\n- Trad:\nSemana 50.0%  |  Mês 50.0% ❌\n") and "🏪" not in board


def test_wording_comes_from_the_settings(spark):
    english = Wording(title="Report", overall="Adherence", units="Key customers", no_units="No data.", day="Yesterday", month="Month")
    inp = _inputs(spark, "2026-11-23", Settings(wording=english, key_groups=(), key_chains=()))
    assert _text(reports.general_report(inp, ReportOptions(areas=False))) == (
        "Report\n\n\nAdherence (Yesterday 21/11 | Month 11)\n\nYesterday: 100.0%  |  Month: 50.0% ❌\n\n"
        "Key customers (Month 11)\n\nNo data.\n"
    )
