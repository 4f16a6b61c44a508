"""One month of synthetic data for four towns, small enough to compute expected results by hand."""

from tests.building import (
    benefit,
    make_control_row,
    make_instalment,
    make_job,
    make_place,
    make_registry_row,
    make_population_row,
)

ALFA = "1100011"
BETA = "1100022"
GAMA = "3300033"
DELTA = "3300044"

TABLES = {
    "places": [
        make_place(ALFA, "Alfa"),
        make_place(BETA, "São Beta"),
        make_place(GAMA, "Gama", "RJ", "SE"),
        make_place(DELTA, "Delta", "RJ", "SE", recent=True),
    ],
    "population": [
        make_population_row(ALFA, 17, 1_000),
        make_population_row(ALFA, 18, 3_000),
        make_population_row(BETA, 17, 1_000),
        make_population_row(BETA, 18, 4_000),
        make_population_row(GAMA, 17, 20_000),
        make_population_row(GAMA, 18, 80_000),
    ],
    "job_records": [
        make_job("110001", "2062", "2000.00", "1900.00"),
        make_job("110001", "2062", "500.00", "500.00", active="SIM", abandoned=None),
        make_job("110001", "2062", "0.00", "0.00", abandoned="1"),
        make_job("110001", "2062", "9000.00", "9000.00", active="0"),
        make_job("110001", "1244", "3000.00", "2800.00"),
        make_job("110001", "1244", None, "1000.00", active="Sim"),
        make_job("110001", "1023", "0.00", "500.00"),
        make_job("110002", "1244", "1062.60", "1000.00"),
        make_job("330003", "2062", "45540.00", "40000.00"),
        make_job("330003", "2062", "45540.01", "40000.00"),
        make_job("330003", "9999", "700.00", "700.00"),
        make_job("999999", "2062", "800.00", "800.00"),
    ],
    "benefits": [
        benefit("26001-Ro-Alfa", "1.518,00"),
        benefit("26001-Ro-Alfa", "882,00"),
        benefit("26002-Ro-São Beta", "937,40"),
        benefit("00000-Zerada", "100,00"),
        benefit("{ñ Class}", "10,00"),
    ],
    "instalments": [
        make_instalment("0001", "ALFA", "A", "400,00"),
        make_instalment("0001", "ALFA", "A", "200,00"),
        make_instalment("0001", "ALFA", "B", "650,00", due="202511"),
    ],
    "household_registry": [make_registry_row("110001", "10", "25", "3", "3.0")],
    "control_totals": [
        make_control_row(2, "12", "2025"),
        make_control_row(5, "5", "3447.40"),
    ],
}


def make_tables_for_periods(*periods: str) -> dict[str, list[dict]]:
    """Return a copy of ``TABLES`` with the monthly rows repeated for each period."""
    tables = dict(TABLES)
    for name in ("benefits", "household_registry", "control_totals"):
        tables[name] = [
            {**row, "competencia": period} for period in periods for row in TABLES[name]
        ]
    tables["instalments"] = [
        make_instalment("0001", "ALFA", "A", period=period) for period in periods
    ]
    return tables
