"""Domain definitions for the income panel: the four income lines, size bands, wage band and employer codes.

Amounts are additive across income lines. Counts are not, because jobs, benefits and families are different units.
"""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class IncomeLine:
    """One source of a place's income. Its panel columns are named ``<key>_<measure>``."""

    key: str
    unit: str
    unit_text: str
    title: str
    has_wage_band: bool

    @property
    def count(self) -> str:
        return f"{self.key}_n"

    @property
    def amount(self) -> str:
        return f"{self.key}_massa"

    @property
    def share(self) -> str:
        return f"{self.key}_part"

    @property
    def mean(self) -> str:
        return f"{self.key}_medio"

    @property
    def rate(self) -> str:
        return f"{self.key}_por100"

    @property
    def base_count(self) -> str:
        """Column name for the denominator of the mean. Mean wages only include pay within the wage band."""
        return f"{self.key}_base_n" if self.has_wage_band else self.count

    @property
    def base_amount(self) -> str:
        """Column name for the numerator of the mean."""
        return f"{self.key}_base_massa" if self.has_wage_band else self.amount


PRIVATE = IncomeLine(
    "salario_privado", "vinculos", "vínculos", "Private wages", has_wage_band=True
)
PUBLIC = IncomeLine(
    "salario_publico", "vinculos", "vínculos", "Public payroll", has_wage_band=True
)
PENSION = IncomeLine(
    "previdencia", "beneficios", "benefícios", "Pensions", has_wage_band=False
)
WELFARE = IncomeLine(
    "bolsa_familia", "familias", "famílias", "Family welfare", has_wage_band=False
)

# Display order in a statement; also the tie-break order for equal amounts.
INCOME_LINES = (PRIVATE, PUBLIC, PENSION, WELFARE)

# Order around the composition circle; also the tie-break order for equal shares.
COMPOSITION_ORDER = (PENSION, PRIVATE, PUBLIC, WELFARE)

# Scope and area name for the national level, which includes all places.
NATIONAL_SCOPE = "todos"

ADULT_AGE = 18

# Population size bands as (label, exclusive upper bound).
SIZE_BANDS = (("ate_5k", 5_000), ("5k_20k", 20_000), ("20k_100k", 100_000))
LARGEST_SIZE_BAND = "100k_mais"

# National monthly minimum wage by year, and the pay range included in means, in multiples of the minimum wage.
MINIMUM_WAGE = {"2022": 1212, "2023": 1320, "2024": 1412, "2025": 1518}
WAGE_BAND = (Decimal("0.7"), Decimal(30))

# Official legal-form codes of public employers, by level of government.
LEGAL_FORMS_BY_LEVEL = {
    "federal": (
        "1015",
        "1040",
        "1074",
        "1104",
        "1139",
        "1163",
        "1198",
        "1252",
        "1287",
        "1317",
        "1341",
    ),
    "estadual": (
        "1023",
        "1058",
        "1082",
        "1112",
        "1147",
        "1171",
        "1236",
        "1260",
        "1295",
        "1325",
    ),
    "municipal": (
        "1031",
        "1066",
        "1120",
        "1155",
        "1180",
        "1244",
        "1279",
        "1309",
        "1333",
    ),
}
UNKNOWN_LEGAL_FORMS = ("0000", "9999")
