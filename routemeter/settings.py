"""Settings of the adherence job: business constants and planning limits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from routemeter.wording import Wording

# Run date used by the jobs when none is given: a Monday, so every audience is served.
DEFAULT_RUN_DATE = date(2026, 11, 23)
# Range used by the history and backfill jobs when none is given.
DEFAULT_FIRST_RUN_DATE = date(2026, 9, 1)
DEFAULT_LAST_RUN_DATE = date(2026, 11, 30)


@dataclass(frozen=True)
class Settings:
    """Constants that change what is counted and how reports read."""

    # Check-in types that mark a visit as done, compared exactly.
    valid_checkins: tuple[str, ...] = ("Manual", "Manual e GPS")
    # Off-route flag meaning "on route", compared ignoring case and accents.
    on_route_value: str = "Nao"
    # Areas listed first in the general and board reports, in this order.
    area_order: tuple[str, ...] = ("Centro Norte", "Filial", "Grandes Redes", "Trad")
    # Key economic groups and key retail chains of the unit sections.
    key_groups: tuple[str, ...] = (
        "Grupo Mandacaru",
        "Grupo Tucunaré",
        "Grupo Jatobá",
        "Rede Tucano",
        "Cliente Sem Cadastro",
    )
    key_chains: tuple[str, ...] = ("Rede Tucano", "Rede Arara", "Rede Carcará")
    # Label of visits whose leader has no area, or whose area is blank.
    unknown_area: str = "Não Identificada"
    # Recipient names used when a general or board leader's name is blank.
    general_recipient: str = "Líder Merchan"
    board_recipient: str = "Diretoria"
    # Roster area values (trimmed, lower-cased) that mark the two audiences.
    general_role_area: str = "merchan"
    board_role_area: str = "diretoria"
    # Customer code given to store text that holds no usable code.
    unknown_customer_code: int = 99999
    # Home country calling code assumed for phones typed without one.
    country_code: str = "55"
    # Preview settings of the dry-run view.
    test_phone: str = "+5500900000000"
    preview_chars: int = 400
    # Collation for matching leader names across tables; None compares them exactly.
    # "UTF8_LCASE_RTRIM" ignores case and trailing spaces, as a case-insensitive
    # source database would.
    name_collation: str | None = None
    # Titles, headings and words of the report texts.
    wording: Wording = Wording()
    # Most rows of period days (run dates times the days of their periods) to broadcast.
    broadcast_row_limit: int = 2_000_000


DEFAULT_SETTINGS = Settings()
