"""A small input dataset in which nearly every row is an edge case.

All names, codes and malformed files are synthetic test data.
"""

from datetime import timedelta
from math import nan
from random import Random

from tests.building import (
    filing,
    installation,
    region,
    report,
    report_file,
    reports,
    ring,
    square,
    jsonstat_file,
    update,
)

_ACUTE = "\N{COMBINING ACUTE ACCENT}"
_NAMES = (
    None,
    "",
    "Kiln",
    ' "Old" Yard, unit\\2\r\nsouth ',
    "Rafinérie",
    f"Rafine{_ACUTE}rie 50%",
    "ΟΔΟΣ",
    "x" * 3000,
)
_HOLDERS = (
    None,
    "",
    " ",
    "Acme Énergie",
    "ACME  ENERGIE ",
    f"Acme E{_ACUTE}nergie",
    "Borg AB",
    "Cairn Oy",
    "Δέλτα",
)
_ENTITY_CODES = (None,) * 12 + ("", "CODE1", " CODE1 ", "CODE2")
_ACTIVITIES = (
    None,
    "20",
    "20",
    "1",
    " 20",
    "020",
    "21",
    "24",
    "29",
    "31",
    "35",
    "40",
    "99",
)
_REVOCATIONS = (None,) * 8 + (
    "2016-03-01",
    "2020-12-31",
    "2024",
    "2031-01-01",
    "",
    "n/a",
    "30/06/2019",
)
_FIRST_YEARS = (None, "2005", " 2013.0", "2012.5", "n/a", "1e99")
_LATITUDES = (
    None,
    "",
    "NaN",
    "Infinity",
    "1,5",
    "1.5d",
    "2°",
    " +2.5e0 ",
    ".5",
    "3.",
    "0",
    "95",
    "1e300",
    "1e999",
)
_AMOUNTS = (
    None,
    -1,
    -1,
    0,
    400,
    400,
    500_500,
    60_000,
    66_000,
    2_000_000,
    90_000_000_000,
)

# Points on a shared border, on a vertex, in a lake, just offshore, too far offshore, by the antimeridian, near the pole.
_COORDINATES = (
    (4, 2),
    (0, 0),
    (1.5, 1.5),
    (-0.04, 3),
    (-0.06, 3),
    (179.999, 10),
    (-179.999, 10),
    (20, 89.95),
    (3, 3),
)

_HEADER = "REGISTRY_CODE,INSTALLATION_IDENTIFIER,PERIOD_YEAR,VERIFIED_EMISSIONS,ALLOCATION,EXCLUDED"


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    ids = [
        f"{country}_{number}"
        for country in ("AA", "GR", "GB")
        for number in range(1, 61)
    ]
    installations = [
        _random_installation(rng, installation_id) for installation_id in ids
    ]
    installations.append(
        {**_random_installation(rng, "AA_1"), "installation_id": "AA-1"}
    )
    yearly_reports = [
        row
        for installation_id in [*ids[:-3], "ZZ_1"]
        for row in _random_history(rng, installation_id)
    ]
    chain_installations, chain_reports = _make_successor_chain()
    return {
        "installations": installations + chain_installations,
        "installation_years": yearly_reports + chain_reports,
        "register_updates": _shuffle_with_duplicates(
            rng, [_random_update(rng, update_id, ids) for update_id in range(150)]
        ),
        "report_filings": _shuffle_with_duplicates(
            rng, [_random_filing(rng, filing_id, ids) for filing_id in range(600)]
        ),
        "report_files": _make_report_files(),
        "drawn_areas": [
            {"area_id": area_id, "ring": outline}
            for area_id, outline in enumerate(_make_outlines())
        ],
        "region_shapes": _regions(),
        "stat_files": _stat_files(),
        "saved_selections": _make_selections(),
        "search_terms": _make_searches(),
    }


def _random_installation(rng: Random, installation_id: str) -> dict:
    lon, lat = rng.choice(
        [
            rng.choice(_COORDINATES),
            (round(rng.uniform(-1, 9), 3), round(rng.uniform(-1, 5), 3)),
            (round(rng.gauss(3.9, 0.03), 4), round(rng.gauss(3.5, 0.03), 4)),
        ]
    )
    return installation(
        installation_id,
        lon,
        (
            rng.choice(_LATITUDES)
            if rng.random() < 0.15 and installation_id != "AA_1"
            else lat
        ),
        installation_name=rng.choice(_NAMES),
        account_holder_name=rng.choice(
            [rng.choice(_HOLDERS), f"Holder {rng.randrange(40)}"]
        ),
        holder_lei=rng.choice(_ENTITY_CODES),
        activity_type_code=rng.choice(_ACTIVITIES),
        permit_revocation_date=rng.choice(_REVOCATIONS),
        year_of_first_emissions=rng.choice(_FIRST_YEARS),
        postal_code=rng.choice((None, "", "00123")),
        universo_estacionarias=installation_id == "AA_1"
        or rng.choice((True,) * 12 + (False, None)),
        as_of=rng.choice((None, "2026-05-15", "2026-05-01")),
    )


def _random_history(rng: Random, installation_id: str) -> list[dict]:
    baseline_tonnes = rng.choice((300, 70_000, 3_000_000))
    is_steady = rng.random() < 0.3
    last_year = 2025 if is_steady else rng.choice((2015, 2020, 2020, 2024, 2025, 2025))
    years = [
        year for year in range(2005, last_year + 1) if is_steady or rng.random() < 0.85
    ]
    years += rng.sample(years, 2) + rng.choices(
        (1990, 2026, 2050, -7), k=rng.random() < 0.1
    )
    rows = []
    for year in years:
        edge_case_amounts = _AMOUNTS + ((-5,) if year < 2024 else ())
        tonnes = round(baseline_tonnes * rng.uniform(0.7, 1.3))
        tonnes = (
            tonnes if is_steady or rng.random() < 0.6 else rng.choice(edge_case_amounts)
        )
        extra_fields = {
            "allocation": rng.choice(_AMOUNTS),
            "excluded": rng.choice((None, False, False, True)),
        }
        rows.append(report(installation_id, year, tonnes, **extra_fields))
    return [*rows, report(installation_id, 2023, -1, excluded=rng.choice((None, True)))]


def _make_successor_chain() -> tuple[list[dict], list[dict]]:
    """Build five consecutive permits at one site, plus a sixth that ties with the last."""
    installations, report_rows = [], []
    for number, start_year in enumerate((2005, 2008, 2011, 2014, 2017, 2017), start=1):
        revocation_date = f"{start_year + 3}-01-01" if start_year < 2017 else None
        installations.append(
            installation(
                f"CC_{number}",
                6 + start_year % 2 / 1000,
                1,
                permit_revocation_date=revocation_date,
            )
        )
        report_rows += reports(
            f"CC_{number}", dict.fromkeys(range(start_year, start_year + 3), 1000)
        )
    return installations, report_rows


def _random_update(rng: Random, update_id: int, ids: list[str]) -> dict:
    installation_id = rng.choice(
        ["AA_1", rng.choice(ids[:40]), f"NEW_{rng.randrange(5)}", "ZZ_1"]
    )
    record = rng.choice(
        [_random_installation(rng, installation_id), installation(installation_id)]
    )
    return update(
        update_id,
        record,
        rng.randrange(0, 190, 10),
        removed=rng.choice((None, False, False, True)),
    )


def _random_filing(rng: Random, filing_id: int, ids: list[str]) -> dict:
    installation_id = rng.choice(
        ["AA_1", rng.choice(ids), rng.choice([*ids[:5], "ZZ_1", "NEW_1"])]
    )
    year = rng.choice((2025, 2025, 2025, 2024, 2022, 2010, 25, 2052))
    tonnes = rng.choice((*_AMOUNTS, -7))
    day = rng.randrange(0, 200, 5) + rng.choice((0, 0, 0.49, 0.999))
    row = filing(
        filing_id,
        installation_id,
        year,
        tonnes,
        day,
        allocation=rng.choice((*_AMOUNTS, -2)),
    )
    delay = timedelta(seconds=rng.choice((-0.5, -3e6, 0, 86_400, 86_400.000001, 3e6)))
    return {
        **row,
        "received_at": row["filed_at"] + delay,
        "withdrawn": rng.choice((None, False, False, True)),
    }


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _regions() -> list[dict]:
    invalid_region_fields = {"name_latn": None, "cntr_code": "XX"}
    antimeridian_island = [square(179, 9, 180, 11)], [square(-180, 9, -179, 11)]
    return [
        region("AA11", [square(0, 0, 4, 4), square(1, 1, 2, 2)], name="Lake Côte"),
        region("EL11", [square(4, 0, 8, 4)[::-1]], *antimeridian_island, name="Isles"),
        region("AA12", [square(1.2, 1.2, 1.4, 1.4)]),
        region("QZ11", [[[0, 4], [8, 4], [8, 4], [4, 4.2], [4, 4.9]]]),
        {
            **invalid_region_fields,
            "nuts_id": "XX11",
            "geometry_json": '{"type": "Point", "coordinates": [3, 3]}',
        },
        {
            **invalid_region_fields,
            "nuts_id": "XX12",
            "geometry_json": '{"type": "Polygon", "coordinates": [[[0, 0], [9, 0], [9',
        },
    ]


def _make_outlines() -> list:
    bow_tie = [(0, 0), (8, 5), (8, 0), (0, 5)]
    valid_rings = [
        square(0, 0, 4, 4),
        square(3.88, 3.4, 3.95, 3.52)[:-1],
        bow_tie,
        square(-500, 2, 500, 3.5),
    ]
    invalid_rings = [
        [],
        [(0, 0), (9, 9)],
        [(0, 0), (9, None), (9, 9), (0, 9)],
        [(3, 3)] * 3,
        [(0, 0), (9, 0), (nan, 9)],
    ]
    return [None, *[ring(positions) for positions in valid_rings + invalid_rings]]


def _stat_files() -> list[dict]:
    return [
        jsonstat_file("gdp_2013.json", {"AA11": 50.0, "EL11": 90.0, "QZ11": 0}),
        jsonstat_file(
            "gdp_2023.json",
            {"AA11": 80.5, "EL11": 70.0, "QZ11": None, "AA": 1e3},
            absent=["AA12"],
        ),
        jsonstat_file("pop_2024.json", {"AA11": 0, "EL11": 1200}, absent=["QZ11"]),
        jsonstat_file(
            "ghg_2023.json",
            {"GR": 1.0, "EL": 9.5, "UK": None, "AA": 0, "QZ": 3.0, "ALL_2020": 99.0},
        ),
        jsonstat_file("two_2020.json", {"AA": 1}, size=[1, 1, 2]),
        jsonstat_file("time_first_2020.json", {"AA": 1}, id=["time", "geo", "unit"]),
        jsonstat_file("no_values_2020.json", {"AA": 1}, value=None),
        {
            "file_name": "cut.json",
            "json_text": jsonstat_file("cut_2020.json", {"AA": 1})["json_text"][:-1],
        },
        {"file_name": "list.json", "json_text": "[1, 2]"},
        {"file_name": "blank.json", "json_text": ""},
        {"file_name": "null.json", "json_text": None},
    ]


def _make_selections() -> list[dict]:
    filters = [
        {},
        {"countries": ["GR"], "regions": [], "compare_to": 0},
        {"countries": ["AA", "AA", None], "compare_to": 1},
        {"countries": ["aa"], "compare_to": 2},
        {"regions": ["EL11"], "compare_to": 3},
        {"regions": ["AA11"], "statuses": ["closed", "never"], "compare_to": 5},
        {"holders": ["Acme Énergie", ""], "countries": ["AA", "GB"], "compare_to": 999},
        {"holders": [None]},
        {
            "installation_ids": ["AA_1", "AA-1", "GB_2"],
            "sectors": ["Other", "Power & heat"],
            "compare_to": 0,
        },
        {"min_mt": 0.0, "compare_to": 0},
        {"min_mt": 0.06, "sectors": ["Power & heat", "Chemicals"]},
        {"regions": ["AA11"], "ring": _make_outlines()[3], "compare_to": 4},
        *[{"ring": outline} for outline in _make_outlines()],
    ]
    return [
        {"selection_id": selection_id, **criteria}
        for selection_id, criteria in enumerate(filters)
    ]


def _make_searches() -> list[dict]:
    texts = (
        None,
        "",
        " ",
        "x",
        "ab",
        " KILN ",
        "rafine",
        "ÉNERGIE",
        "e  e",
        "0%",
        ".*",
        "\\",
        "el1",
        "teaa",
        "οδος",
    )
    return [
        {"search_id": search_id, "typed_text": text}
        for search_id, text in enumerate(texts)
    ]


def _make_report_files() -> list[dict]:
    lines = [
        "AA,1,2026,10,-1,true",
        'AA, +2 ,2026,"-5",0, FALSE',
        "",
        '"A,""A",3,2026,,,',
        "AA,4,2026,1.5,1,",
        "AA,4,99999999999,1,1,",
        "AA,99999999999999999999,2026,1,1,",
        "AA,4,2026,1,1,yes",
        " ,4,2026,1,1,",
        "AA,4,2026,1,1",
        "AA,4,2026,1,1,,",
        'AA,4,2026,"1,1,',
        'AA,4,2026,"1"1,1,',
        " ",
        _HEADER,
    ]
    reordered_header = ",".join(
        [
            '\N{BYTE ORDER MARK}"EXCLUDED"',
            '"NOTE, IF ANY"',
            *reversed(_HEADER.split(",")),
        ]
    )
    long_note = 'a,""' * 5000
    return [
        report_file("plain.csv", "\n".join([_HEADER, *lines, lines[0], ""])),
        report_file(
            "reordered.csv",
            f'{reordered_header}\r\nfalse,"{long_note}",nonsense,7,8,2025,9,GR\r\n\r\n',
        ),
        report_file("lower.csv", f"{_HEADER.lower()}\n{lines[0]}"),
        report_file("short.csv", "REGISTRY_CODE, PERIOD_YEAR,EXCLUDED\nAA,2026,"),
        report_file("header_only.csv", _HEADER),
        report_file("empty.csv", ""),
        report_file("null.csv", None),
    ]
