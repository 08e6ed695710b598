"""Small, seeded input tables with far more data quality issues than the sample data.

All names, values and malformed strings are synthetic.
"""

import datetime
import itertools
import json
import random
from collections.abc import Iterator

from quartermill.functions.periods import QUARTER_NAMES
from quartermill.model import AGE_METRICS, GDP_METRICS, LABOUR_METRICS
from tests.support.tables import quarter

BIG_ID = 2**62
OFFICIAL_PROVINCES = {
    1: [
        "North",
        "south",
        "Église, l'Haut & Bas",
        ' padded "name" ',
        "All",
        "\U0001f30d",
        "ｚ",
    ],
    BIG_ID: ["North", "x" * 300, "two\nlines"],
    BIG_ID + 1: ["Only"],
    -5: [],
}
ALIASES = [(1, "Nord", "North"), (1, "Norte", "Nord"), (1, "Total", "All provinces")]
SECTORS = ["Mining", "Trade", "Finance", "All", "mining"]
MALFORMED_NUMBERS = [
    "-",
    " - ",
    ".",
    "",
    " ",
    "n/a",
    "1,5",
    "12d",
    "NaN",
    "1e999",
    "1 234.5",
    "0x1p3",
    "٣",
]
BAD_HEADERS = [
    "Q1 2020",
    "jan-mar 2020",
    "Jan-Mar  2020",
    "Jan-Mar 0999",
    "2013*",
    "999",
    "1e4",
]


def _random_value(rng: random.Random, baseline: float = 30) -> float | None:
    """Return a random value near ``baseline``, or occasionally null, zero or a constant to create ties."""
    choice = rng.choice([None, 0.0, 22.0, 38.0, *["plain"] * 12])
    return rng.uniform(0.7, 1.3) * baseline if choice == "plain" else choice


def _random_quarters(rng: random.Random) -> list[datetime.date]:
    """Return a range of quarters with random gaps. The range may be short or end early."""
    first, last = rng.choice([(1, 56), (1, 56), (1, 55), (7, 40), (50, 56)])
    return [quarter(2011, n) for n in range(first, last + 1) if rng.random() < 0.9]


def _get_reporting_provinces(territory: int) -> list[str]:
    return [*OFFICIAL_PROVINCES[territory], "Unlisted", ""]


def _generate_labour_rows(rng: random.Random) -> Iterator[dict]:
    report_ids = itertools.count(BIG_ID)
    for territory in OFFICIAL_PROVINCES:
        for province in _get_reporting_provinces(territory):
            trend = rng.choice(
                ["constant", "withheld", "rising", "rising", "falling", "level"]
            )
            for step, date in enumerate(_random_quarters(rng)):
                for _ in range(rng.choice([1, 1, 1, 2, 4])):
                    rate = {
                        "constant": 0.1,
                        "withheld": None,
                        "rising": _random_value(rng, 5 + 2.5 * step),
                        "falling": _random_value(rng, max(80 - 2 * step, 1)),
                        "level": _random_value(rng, 38),
                    }[trend]
                    base_timestamp = datetime.datetime.combine(
                        date, datetime.time(0, 30)
                    )
                    yield {metric: _random_value(rng) for metric in LABOUR_METRICS} | {
                        "report_id": next(report_ids),
                        "territory_id": territory,
                        "province": province,
                        "quarter_start": date,
                        "unemployment_rate": rate,
                        "received_at": base_timestamp
                        + datetime.timedelta(rng.choice([0, 92, 182, 400])),
                    }


def _generate_industry_rows(rng: random.Random) -> Iterator[tuple]:
    for territory, sector in itertools.product(OFFICIAL_PROVINCES, SECTORS):
        for province in _get_reporting_provinces(territory):
            yield from (
                (territory, sector, province, q, _random_value(rng))
                for q in _random_quarters(rng)
            )


def _generate_age_group_rows(rng: random.Random) -> Iterator[tuple]:
    for territory, age_group in itertools.product(
        OFFICIAL_PROVINCES, ["15-24", "25-34", "35-44", "15-64"]
    ):
        for date in _random_quarters(rng):
            yield territory, age_group, date, *(_random_value(rng) for _ in AGE_METRICS)


def _generate_indicator_rows(rng: random.Random) -> Iterator[tuple]:
    for territory in OFFICIAL_PROVINCES:
        name_variants = [
            "Nord",
            "\xa0Nord\t",
            "Norte",
            "NORTH",
            " North",
            "Total",
            "All provinces",
        ]
        categories = {
            "unemployment_rate": ["Women", "Men", "women"],
            "employed_thousands": [*SECTORS[1:], "Other"],
            "neet_thousands": [*_get_reporting_provinces(territory), *name_variants],
            "other": ["Women"],
        }
        for metric, names in categories.items():
            for name in names:
                yield from (
                    (territory, metric, name, q, _random_value(rng))
                    for q in _random_quarters(rng)
                )


def _generate_gdp_rows(rng: random.Random) -> Iterator[tuple]:
    for territory, year, metric in itertools.product(
        OFFICIAL_PROVINCES, range(2013, 2025), GDP_METRICS
    ):
        for province in _get_reporting_provinces(territory):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                yield territory, province, year, rng.choice(
                    [metric] * 9 + ["other"]
                ), _random_value(rng)


def _generate_header(rng: random.Random, axis: str, period_index: int) -> str:
    if rng.random() < 0.1:
        return rng.choice(BAD_HEADERS)
    period_index -= rng.random() < 0.15
    if axis == "year":
        return rng.choice(["{}", "{}.0", " {}.9 ", "{}0e-1"]).format(
            2014 + period_index
        )
    date = quarter(2014, period_index + 2)
    label = f"{QUARTER_NAMES[date.month // 3]} {date.year}"
    return rng.choice(["{}", "{}", "\xa0{}", "{}*", "{}\n(thousand)", "{}5"]).format(
        label
    )


def _generate_sheet_cells(
    rng: random.Random, layout_rows: list[dict], provinces: list[str]
) -> dict[tuple[int, int], str]:
    """Generate a sheet's headers, labels and values, including one column past the layout's range."""
    cells = {}
    period_offset = rng.randrange(3)
    for row in layout_rows:
        last_col = row["last_col"]
        for step, col_no in enumerate(sorted({*range(2, 16), last_col, last_col + 1})):
            cells.setdefault(
                (row["header_row"], col_no),
                _generate_header(rng, row["axis"], step + period_offset),
            )
            if (value := _random_value(rng)) is not None:
                formatted = rng.choice(
                    ["{}", "{}", "\t{}\xa0", "+{}0", "{:.9E}"]
                ).format(value)
                cells[row["row_no"], col_no] = (
                    rng.choice(MALFORMED_NUMBERS) if rng.random() < 0.1 else formatted
                )
        valid_labels = provinces[row["province_no"] - 1 : row["province_no"]]
        if label := rng.choice([*valid_labels * 6, " Nord ", "Norte", None]):
            cells[row["row_no"], 1] = label
    return cells


def _cells(rng: random.Random, layout: list[dict]) -> Iterator[tuple]:
    sheets = sorted({row["sheet"] for row in layout})
    for territory, provinces in OFFICIAL_PROVINCES.items():
        for release in (
            [BIG_ID + n for n in (0, 1, 2, 4)] if territory == 1 else [BIG_ID]
        ):
            for sheet in rng.sample(sheets, rng.choice([6, 7, 7])):
                cells = _generate_sheet_cells(
                    rng, [row for row in layout if row["sheet"] == sheet], provinces
                )
                yield from (
                    (territory, release, sheet, *position, text)
                    for position, text in cells.items()
                )
    yield 1, BIG_ID + 3, "Notes", 1, 1, "9" * 30_000 + " is no figure"


def _generate_geojson_rows() -> Iterator[tuple]:
    ring = [[0, 0], [1.5, -2], [3e1, 4, 99], [0, 0]]
    geometries = [
        {"type": "Polygon", "coordinates": [ring, ring]},
        {"coordinates": [[ring], [ring]], "type": "MultiPolygon"},
        {"type": "Polygon", "coordinates": []},
        None,
    ]
    names = [*OFFICIAL_PROVINCES[1][:4], "North", "Nord", "NORTH", None]
    features = [
        {"properties": {"name": name}, "geometry": geometry}
        for name, geometry in zip(names, itertools.cycle(geometries))
    ]
    valid_json = json.dumps(
        {"features": [*features, {}, {"properties": None}]}, indent=1
    )
    texts = [
        valid_json,
        json.dumps({"features": features[1:2]}),
        valid_json[:-9],
        valid_json + "}",
        f"[{valid_json}]",
    ]
    texts += [
        "",
        "null",
        '{"features": []}',
        '{"features": {}}',
        valid_json.replace('"', "'"),
    ]
    for file_id, text in enumerate(texts):
        yield BIG_ID + file_id, 1, "map.geojson", text


def generate_edge_case_tables(layout: list[dict], seed: int = 7) -> dict[str, list]:
    """Generate rows for `tests.support.tables.write_tables`, in random order with many duplicates."""
    rng = random.Random(seed)

    def duplicate_and_shuffle(rows: Iterator) -> list:
        rows = list(rows)
        rows += rng.sample(rows, len(rows) // 10) + rows[:1] * 300
        return rng.sample(rows, len(rows))

    return {
        "sheet_layouts": layout,
        "provinces": [
            (territory, province_no, name)
            for territory, names in OFFICIAL_PROVINCES.items()
            for province_no, name in enumerate(names, start=1)
        ],
        "province_aliases": ALIASES,
        "boundary_files": list(_generate_geojson_rows()),
        "sheet_cells": duplicate_and_shuffle(_cells(rng, layout)),
        "labour_reports": duplicate_and_shuffle(_generate_labour_rows(rng)),
        "industry_reports": duplicate_and_shuffle(_generate_industry_rows(rng)),
        "age_reports": duplicate_and_shuffle(_generate_age_group_rows(rng)),
        "indicator_reports": duplicate_and_shuffle(_generate_indicator_rows(rng)),
        "gdp_reports": duplicate_and_shuffle(_generate_gdp_rows(rng)),
    }
