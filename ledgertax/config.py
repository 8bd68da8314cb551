"""Report parameters.

Every figure the withholding reports depend on is a field of one frozen
``ReportConfig``; nothing is hard-coded in the operators.  ``DEFAULT_CONFIG``
holds the parameters of the standard monthly run.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Consolidation:
    """Companies whose name contains ``pattern`` report under ``target_id``."""

    pattern: str
    target_id: int
    target_name: str
    regex: bool = False


@dataclass(frozen=True)
class ReportConfig:
    # scope shared by detail and summary
    period_from: int = 202506
    period_to: int = 202506
    filer_tax_id: str | None = "901234561"
    account_prefix: str = "2519"
    # detail
    leaf_length: int = 12
    company_from: int = 1000
    company_to: int = 899999
    detail_excluded: tuple[int, ...] = (520117,)
    consolidations: tuple[Consolidation, ...] = (
        Consolidation("GRUPO ALBORADA", 480210, "PA GRUPO ALBORADA - CONSOLIDADORA"),
    )
    # summary
    account_low: int = 2519
    account_high: int = 251905059999
    group_length: int = 4
    rounding_digits: int = -3
    summary_excluded: tuple[int, ...] = (611001, 611002, 611003)
    # payables
    payables_company_id: int = 520117
    payables_company_name: str = "PA ARRIENDOS NORTE"
    payables_period: int = 202506
    payables_chart_id: int = 14
    file_marker: str = "Movimiento AP"
    sheet: str = "AP"
    skip_rows: int = 1
    # multi-filer runs
    all_periods_from: int = 202401
    all_periods_to: int = 202512
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)

    def for_all_filers(self, period_from: int | None = None, period_to: int | None = None) -> "ReportConfig":
        """The same report for every filer over a period range."""
        return replace(
            self,
            filer_tax_id=None,
            period_from=self.all_periods_from if period_from is None else period_from,
            period_to=self.all_periods_to if period_to is None else period_to,
        )


DEFAULT_CONFIG = ReportConfig()

# The headers of the filed workbook, in filing order (our column -> filed header).
DETAIL_HEADERS = {
    "account": "CUENTA",
    "tax_id": "NIT_TERCERO",
    "party_name": "NOMBRE_TERCERO",
    "party_type": "TIPO",
    "description": "DESCRIPCION",
    "company_id": "CODIGO_EMPRESA",
    "company_name": "NOMBRE_EMPRESA",
    "opening": "INICIAL",
    "amount": "VALOR",
    "closing": "SALDO",
    "period": "PERIODO",
    "chart_id": "ETCT",
    "base": "BASE",
    "withheld": "RETENCION",
    "concept": "CONCEPTO",
    "concept_type": "CONCEPTO_TIPO",
}

SUMMARY_HEADERS = {
    "company_id": "COD",
    "company_name": "NOM",
    "filer_tax_id": "NIT",
    "account_group": "CTA",
    "balance": "SALD",
}

# Sheet names of the filed workbook: detail first, then summary.
DETAIL_SHEET = "Generico_Datos"
SUMMARY_SHEET = "Generico_Consolidado"
