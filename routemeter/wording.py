"""Words of the report texts, and the options that shape a report."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Wording:
    """Every title, heading and word of the reports, in Portuguese as recipients read it."""

    title: str = "📊 Relatório Merchandising"
    area_title: str = "📊 Relatório Merchan - "
    overall: str = "Aderência ao Roteiro Geral"
    area_overall: str = "Aderência ao Roteiro "
    areas: str = "📍 Aderência ao Roteiro por Área"
    units: str = "🏪 Grupos/Redes Importantes"
    board_units: str = "🏪 Grupos Econômicos Importantes"
    workers: str = "👥 Colaboradores (ordem alfabética)"
    no_units: str = "Sem dados no período."
    no_workers: str = "Sem colaboradores com visitas planejadas ontem."
    day: str = "Ontem"
    week: str = "Semana"
    last_week: str = "Semana Anterior"
    month: str = "Mês"


@dataclass(frozen=True)
class ReportOptions:
    """Sections and titles of one general or board report; a title left out is the
    one of the wording."""

    areas: bool = True
    units: bool = True
    areas_title: str | None = None
    units_title: str | None = None
    month_title: str | None = None
