"""The data dictionary that is published with the panel."""

from collections.abc import Sequence

from townledger.domain import (
    ADULT_AGE,
    LARGEST_SIZE_BAND,
    INCOME_LINES,
    PUBLIC,
    SIZE_BANDS,
    WAGE_BAND,
)

_MONEY_UNIT = "R$"
_NO_UNIT = "-"

_CAVEATS = """\
Amounts may be added across lines. Counts may not: one person can hold a job, draw a benefit and belong to a
welfare family, so the panel has no total of people, and the rates may add up to more than 100.

A count of 0 means that the source has no record for the place, which is not the same as no income.
"""


def get_column_descriptions() -> dict[str, tuple[str, str]]:
    """Return a mapping from each panel column to its description and unit."""
    size_bands_text = ", ".join(
        f"`{band}` under {limit:,}" for band, limit in SIZE_BANDS
    )
    wage_band_text = f"December pay of {WAGE_BAND[0]} to {WAGE_BAND[1]} minimum wages"
    descriptions = {
        "period": ("Month, as YYYYMM", _NO_UNIT),
        "cod_ibge": ("Canonical seven-digit place code", _NO_UNIT),
        "nome": ("Place name", _NO_UNIT),
        "uf": ("State", _NO_UNIT),
        "regiao": ("Region", _NO_UNIT),
        "pop_total": ("Residents", "people"),
        "pop_adulta": (f"Residents aged {ADULT_AGE} or more", "people"),
        "porte": (
            f"Size band by residents: {size_bands_text}, else `{LARGEST_SIZE_BAND}`",
            _NO_UNIT,
        ),
        "massa_total": ("Sum of the four lines' amounts", _MONEY_UNIT),
        "massa_per_capita": ("Total amount per resident", f"{_MONEY_UNIT} per person"),
        "salario_publico_municipal_n": (
            "Public jobs at the municipal level",
            PUBLIC.unit,
        ),
        "salario_publico_municipal_massa": (
            "Public payroll at the municipal level",
            _MONEY_UNIT,
        ),
        "salario_publico_estadual_n": ("Public jobs at the state level", PUBLIC.unit),
        "salario_publico_federal_n": ("Public jobs at the federal level", PUBLIC.unit),
        "bolsa_familia_n_competencia": (
            "Families paid in the month, arrears included",
            "familias",
        ),
        "bolsa_familia_massa_competencia": (
            "Welfare paid in the month, arrears included",
            _MONEY_UNIT,
        ),
        "bolsa_familia_pessoas": ("People in welfare families, as published", "people"),
        "media_pessoas_pbf": (
            "Mean size of welfare families, as published",
            "people per family",
        ),
        "tam_medio_familia": (
            "Mean size of all registered families",
            "people per family",
        ),
        "cadunico_familias": ("Families in the household registry", "familias"),
        "cadunico_pessoas": ("People in the household registry", "people"),
    }
    for line in INCOME_LINES:
        fallback_note = (
            ", with the year's mean pay for jobs that report none for December"
            if line == PUBLIC
            else ""
        )
        wage_band_note = (
            f" over jobs with {wage_band_text}" if line.has_wage_band else ""
        )
        if line.has_wage_band:
            descriptions[line.base_count] = (
                f"{line.title}: jobs with {wage_band_text}",
                line.unit,
            )
            descriptions[line.base_amount] = (
                f"{line.title}: pay of the jobs with {wage_band_text}",
                _MONEY_UNIT,
            )
        descriptions[line.count] = (f"{line.title}: count", line.unit)
        descriptions[line.amount] = (
            f"{line.title}: amount in the month{fallback_note}",
            _MONEY_UNIT,
        )
        descriptions[line.share] = (
            f"{line.title}: share of the total amount",
            "fraction",
        )
        descriptions[line.mean] = (
            f"{line.title}: mean{wage_band_note}",
            f"{_MONEY_UNIT} each",
        )
        descriptions[line.rate] = (
            f"{line.title}: count relative to adults",
            f"{line.unit} per 100 adults",
        )
    return descriptions


def data_dictionary(columns: Sequence[str]) -> str:
    """Render the data dictionary for ``columns`` as Markdown. Raises ``KeyError`` for an undocumented column."""
    descriptions = get_column_descriptions()
    rows = [f"| `{name}` | {' | '.join(descriptions[name])} |" for name in columns]
    return "\n".join(
        [
            "# Income panel",
            "",
            "| Column | Meaning | Unit |",
            "|---|---|---|",
            *rows,
            "",
            _CAVEATS,
        ]
    )
