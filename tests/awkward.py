"""Synthetic, deliberately corrupted raw tables with many ties, nulls, refunds, collisions and conflicts."""

from itertools import product
from random import Random

from tests import building
from townledger.domain import INCOME_LINES

TEST_PERIODS = ("202412", "202501", "202511", "202512")

_PLACE_NAMES = (
    "Santa Maria do Sul",
    "Santa Maria da Serra",
    "Santa Marta",
    "Paraty",
    "Parati-Mirim",
    "Água Boa",
    "Agua-Boa",
    "Olho d'Água",
    "Assú",
    "1º de Maio",
    "Vila 100%_",
)
_STATES = (("RO", "N"), ("SE", "NE"), ("RJ", "SE"), ("XX", None), (None, None))
_LOCALE_AMOUNTS = (
    "100,00",
    "100,00",
    "200,00",
    " 1.000,5 ",
    "0,00",
    "-100,00",
    "-300",
    "0,50",
    "2.500.000.000,00",
)
_MALFORMED_AMOUNTS = (None, "", "R$ 1", "1,000,00", "+1,00", "1,00\n")
_WAGE_VALUES = (
    "100.00",
    "200",
    " 1062.6",
    "988.40",
    "45540.00",
    "45540.01",
    "0",
    "-100.00",
    "",
    None,
    "1.518,00",
    "1e3",
)
_SEARCH_TERMS = (
    "san",
    " SANTA MAR ",
    "agua",
    "A\N{COMBINING ACUTE ACCENT}gua b",
    "a",
    "é",
    "%_",
    "a ",
    "d'á",
    "",
    None,
    "ta" * 500,
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    towns = [
        (f"{100_000 + index}{index % 10}", name, uf, region)
        for index, ((uf, region), name) in enumerate(product(_STATES, _PLACE_NAMES))
        if rng.random() < 0.75
    ]
    codes = [town[0] for town in towns]
    return {
        "places": [
            building.make_place(*town, recent=rng.random() < 0.2) for town in towns
        ],
        "place_aliases": [
            building.alias(feed, name, rng.choice([*codes[:9], "9999999"]), uf)
            for feed, name in (
                ("benefits", "Açu"),
                ("benefits", "Santa Maria"),
                ("instalments", "ACU"),
            )
            for uf in ("RO", "RJ")
        ],
        "population": [
            building.make_population_row(
                code, age, rng.choice([0, None, 2_500, 2_500, 10_000, 50_000]), year
            )
            for code, year, age in product(
                [*codes[2:], "100001"], ("2024", "2025"), (17, 18)
            )
        ],
        "household_registry": [
            building.make_registry_row(
                code[:6],
                *rng.choices(["0", " 8 ", "25", "1.5", "n/d", None], k=3),
                rng.choice(["2.125", "2.675", "0", ".5", None]),
                period=period,
            )
            for code, period in product(codes[1:], TEST_PERIODS[1:])
        ],
        "job_records": [_random_job(rng, codes[5:]) for _ in range(260)],
        "benefits": [
            _random_benefit(rng, towns[3:], rng.choice(TEST_PERIODS[1:]))
            for _ in range(300)
        ],
        "instalments": [_random_instalment(rng, towns[3:]) for _ in range(330)],
        "control_totals": [
            building.make_control_row(
                row_no,
                rng.choice(["3", " 40 ", "0", "-", None]),
                rng.choice(["100.00", "-50.5", "0.00", "x", "7"]),
                rng.choice(["41 - Idade", " 07x", "99", "Total", None]),
                period,
                sheet,
            )
            for (sheet, period), row_no in product(
                enumerate(("202512", "202512", "202511", "202001")), range(1, 13)
            )
        ],
        "place_lookups": [
            _random_lookup(rng, lookup_id, codes) for lookup_id in range(400)
        ],
        **_random_boundaries(rng, codes),
    }


def _random_job(rng: Random, codes: list[str]) -> dict:
    code = rng.choice(codes)
    return building.make_job(
        rng.choice([code[:6]] * 6 + [code, f" {code[:6]} ", "", None]),
        rng.choice(
            [
                "2062",
                "2062",
                "1244",
                "1244",
                " 1023",
                "1015",
                "1999",
                "9999",
                "0",
                "",
                "12440",
                None,
            ]
        ),
        rng.choice(_WAGE_VALUES),
        rng.choice(_WAGE_VALUES),
        rng.choice(["1", "1", "1", "SIM", " Sim", "sim", "0", None]),
        rng.choice(["0", "0", "0", None, " 1"]),
        rng.choice(["2024", "2025", "2025"]),
        ocupacao=rng.choice(["1", "2", None]),
        idade=rng.choice(["30", "x", None]),
    )


def _random_place_label(rng: Random, towns: list[tuple]) -> str | None:
    code, name, uf, _ = rng.choice(towns)
    prefix = f"{code[1:6]}-{(uf or 'ZZ').title()}-"
    edge_cases = [
        prefix + "Açu",
        prefix + rng.choice(_PLACE_NAMES)[:11],
        prefix,
        prefix.upper() + name,
        code[1:6],
        "",
        None,
    ]
    return f" {prefix}{name[:11]}  " if rng.random() < 0.85 else rng.choice(edge_cases)


def _random_benefit(rng: Random, towns: list[tuple], period: str) -> dict:
    amount = rng.choice(
        _LOCALE_AMOUNTS + (_MALFORMED_AMOUNTS if period == "202511" else ())
    )
    benefit_type = rng.choice(["41", "41 ", "07", "7", "", None])
    return building.benefit(
        _random_place_label(rng, towns),
        amount,
        period,
        benefit_type,
        _random_place_label(rng, towns[: rng.randint(1, 20)]),
    )


def _random_instalment(rng: Random, towns: list[tuple]) -> dict:
    code, name, uf, _ = rng.choice(towns)
    spellings = [name.upper()] * 3 + [
        f"{name} (EX-VILA)",
        name[:-1] + "X",
        "PARATI",
        "SANTA MARIA",
        "ACU",
        "",
        None,
    ]
    period = rng.choice(TEST_PERIODS)
    return building.make_instalment(
        rng.choice([code[4:6].zfill(4)] * 8 + [" 0001", "", None]),
        rng.choice(spellings),
        rng.choice([str(rng.randrange(40))] * 5 + [" 7", " ", None]),
        rng.choice(_LOCALE_AMOUNTS[:-1] * 2 + _MALFORMED_AMOUNTS),
        period,
        rng.choice(
            [period] * 8 + [f" {period}", "202412", "202601", "202513", "000000", ""]
        ),
        rng.choice([uf] * 6 + [f" {uf}".lower(), "", None]),
    )


def _random_lookup(rng: Random, lookup_id: int, codes: list[str]) -> dict:
    line_keys = [line.key for line in INCOME_LINES]
    return building.make_lookup(
        lookup_id,
        rng.choice([*codes, "0", None]),
        rng.choice([*line_keys, *line_keys, "other"]),
        rng.choice(["estado", "regiao", "todos", "todos", "elsewhere"]),
        competencia=rng.choice([*TEST_PERIODS, "203001"]),
        termo=rng.choice(_SEARCH_TERMS),
        porte=rng.choice(
            [None, None, None, "ate_5k", "5k_20k", "20k_100k", "", "todos"]
        ),
        foco=rng.choice([None, None, None, "SE", "N", "RO", "previdencia", ""]),
        expandido=rng.random() < 0.3,
    )


def _random_boundaries(rng: Random, codes: list[str]) -> dict[str, list[dict]]:
    """Generate two meshes, each a strip of square cells that share their left and right edges with their neighbours."""
    arcs, shapes = [], []
    for mesh in (1, 2):
        cell_codes = rng.sample([*codes, "9999999"], 25)
        for cell in range(len(cell_codes) + 1):
            left, right = 10 * cell, 10 * cell + 10
            hole = [
                (left + 2, 2),
                (left + 6, 2),
                (left + 6, 6),
                (left + 2, 6),
                (left + 2, 2),
            ]
            cell_arcs = [
                [(left, 0), (left, 5), (left, 10)],
                [(left, 10), (right, 10)],
                [(right, 0), (left, 0)],
                hole,
            ]
            arcs += [
                building.make_arc(4 * cell + i, *points, mesh=mesh, scale=0.01)
                for i, points in enumerate(cell_arcs)
            ]
        for cell, code in enumerate(cell_codes):
            first_arc = 4 * cell
            ring = [first_arc, first_arc + 1, ~(first_arc + 4), first_arc + 2]
            variants = [
                *[("Polygon", [ring])] * 6,
                ("Polygon", [ring, [first_arc + 3]]),
                ("Polygon", [[~index for index in reversed(ring)], [first_arc + 3]]),
                ("Polygon", [[], ring[:2]]),
                ("MultiPolygon", [[ring], [[~(first_arc + 3)]]]),
                ("MultiPolygon", [ring]),
                ("Polygon", [ring, [9_999]]),
                ("LineString", ring),
                (None, [ring]),
            ]
            shape_type, arc_indexes = rng.choice(variants)
            shapes.append(building.shape(code, str(arc_indexes), shape_type, mesh))
    return {"boundary_arcs": arcs, "boundary_shapes": shapes}
