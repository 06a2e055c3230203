"""Small input tables that consist mostly of edge cases.

All data is synthetic. The malformed numbers, JSON and geometries are intentional.
"""

import json
import random
from datetime import datetime, timedelta

from shirepulse.sources.catalog import Catalog
from tests.rows import make_feature, manifest, page, record, make_square, stamp

_COLUMNS, _ROWS = 7, 5
_MEASURES = [
    "DIABETES",
    "OBESITY",
    "DEPRESSION",
    "CSMOKING",
    "LPA",
    "BINGE",
    "ACCESS2",
    "CHECKUP",
    "VISION",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "N/A",
    "12,5",
    "12.5%",
    "NaN",
    " 7.25\t",
    "1.25e1",
    "+3",
    ".5",
    "5.",
    "0",
    "-0.0",
    "100",
]
_EDGE_CASE_COUNTS = [
    None,
    "1,234",
    "12.5",
    "-12.5",
    "12e2",
    "3000000000",
    "2147483647",
    " 7 ",
    "NaN",
    "0",
]
_EDGE_CASES_BY_COLUMN = {
    "year": [None, " 2023", "2022 ", "2020"],
    "stateabbr": [None, "US", "us", "US ", "qa", ""],
    "statedesc": [None, "", "Quland "],
    "locationname": [
        None,
        "",
        ' Peña, "Old" ',
        "Pen\N{COMBINING TILDE}a",
        "two\nlines",
        "cr\r\nlf\r",
        "#\\",
        "\N{FULLWIDTH YEN SIGN}",
        "😀",
    ],
    "locationid": [None, "", "1000", "😀\n"],
    "category": [None, "", "Other", "prevention"],
    "measureid": [None, "diabetes", "GOUT", ""],
    "datavaluetypeid": [None, "Unknown", "ageadjprv"],
    "data_value": [*_EDGE_CASE_NUMBERS, "-0.1", "100.1", "12345.25"],
    "low_confidence_limit": _EDGE_CASE_NUMBERS,
    "high_confidence_limit": _EDGE_CASE_NUMBERS,
    "totalpopulation": _EDGE_CASE_COUNTS,
    "totalpop18plus": _EDGE_CASE_COUNTS,
    "data_value_footnote_symbol": ["*", "", "  "],
    "data_value_footnote": ["note\n" * 2000, "\t"],
    "geolocation": [
        None,
        {"coordinates": []},
        {"coordinates": [1.5]},
        {"coordinates": [None, 2.5]},
    ],
}
_POINTS = [
    [0.5, 0.5],
    [2.1, 2.1],
    [2.5, 2.5],
    [50.5, 50.5],
    [-3.0, -3.0],
    [200.00002, 200.00002],
    [1e300, -1e300],
]

# Covers a daylight saving gap in the test time zone, and both sides of week boundaries and freshness thresholds.
_LOAD_TIMES = [
    datetime(2025, 1, 6),
    datetime(2025, 1, 14, 0, 0, 0, 999999),
    datetime(2025, 1, 29, 0, 0, 2),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 16, 23, 59, 59, 999999),
    datetime(2025, 3, 17),
    datetime(2025, 4, 2, 0, 0, 1, 500000),
]


def _county_id(column: int, row: int) -> str:
    return f"0{column}00{row}"


def _make_estimates(rng: random.Random) -> list[dict]:
    categories = {measure.measureid: measure.category for measure in Catalog.standard()}
    rows = []
    for _ in range(2000):
        column = rng.randrange(_COLUMNS)
        row = rng.randrange(_ROWS)
        measureid = rng.choice(_MEASURES)
        value = 7.7 if measureid == "VISION" else 10 + column + rng.randrange(8) * 0.3
        estimate = record(
            _county_id(column, row),
            f"{value:.1f}",
            year=rng.choice(["2023", "2023", "2022"]),
            stateabbr=f"Q{'ABCDEFG'[column]}",
            measureid=measureid,
            category=categories[measureid],
            datavaluetypeid=rng.choice(["AgeAdjPrv", "AgeAdjPrv", "CrdPrv"]),
            low_confidence_limit=f"{value - rng.randrange(-1, 4) * 0.3:.1f}",
            high_confidence_limit=f"{value + rng.randrange(4) * 0.3:.1f}",
            totalpop18plus=[None, "0", "100", "100", "800"][row],
            geolocation={
                "coordinates": (
                    rng.choice(_POINTS)
                    if rng.random() < 0.05
                    else [column + 0.5, row + 0.5]
                )
            },
            _loaded_at=rng.choice(_LOAD_TIMES[: column + 1]),
        )
        estimate.update(
            {
                name: rng.choice(edge_cases)
                for name, edge_cases in _EDGE_CASES_BY_COLUMN.items()
                if rng.random() < 0.025
            }
        )
        rows += [estimate] * rng.choice([1, 1, 1, 1, 3])
    national_rows = [
        record(
            "59",
            value,
            year=year,
            stateabbr="US",
            locationname=None,
            measureid=measureid,
        )
        for measureid in _MEASURES[:4]
        for year, value in [
            ("2023", "13.9"),
            (" 2023", "12.0"),
            ("2023", "140"),
            ("2022-2023", "50"),
            ("2022", "NaN"),
        ]
    ]
    top_ranked_rows = [
        record("09", "99.9", locationname=name)
        for name in _EDGE_CASES_BY_COLUMN["locationname"][:3]
    ]
    name_variant_rows = [
        record(f"08{n}", "NaN", locationname=name)
        for n, name in enumerate(_EDGE_CASES_BY_COLUMN["locationname"])
    ]
    return [
        *rows,
        *national_rows,
        *top_ranked_rows,
        *name_variant_rows,
        record(year="n/a", stateabbr=None),
        {},
    ]


def _make_boundaries() -> list[dict]:
    interior_ring = make_square(2.25, 2.25, 0.5)
    multipolygon = {
        "coordinates": [[make_square(50, 50)], [make_square(-1, 0)[::-1]]],
        "type": "MultiPolygon",
    }
    grid = [
        make_feature(
            _county_id(column, row),
            make_square(column, row),
            *([interior_ring] if (column, row) == (2, 2) else []),
        )
        for column in range(_COLUMNS)
        for row in range(_ROWS)
        if (column, row) not in [(4, 4), (5, 0)]
    ]
    return [
        *grid,
        *grid[:3],
        *(make_feature(f"road{n}", make_square(_COLUMNS + n, 0)) for n in range(6)),
        make_feature("lake", interior_ring[::-1]),
        make_feature("twin", make_square(0, 0)),
        make_feature("vast", make_square(100, 100, 1000)),
        make_feature("speck", make_square(200, 200, 0.00005)),
        make_feature("stutter", [[0.0, -0.0], [0, 0], [1, 0], [1, 0], [1, -1], [0, 0]]),
        make_feature("hollow"),
        make_feature(None, make_square(3, 3)),
        {
            "feature_id": _county_id(1, 1),
            "geometry_json": json.dumps(multipolygon, indent=1),
        },
        {
            "feature_id": _county_id(4, 4),
            "geometry_json": grid[0]["geometry_json"][:-1],
        },
        {"feature_id": _county_id(4, 4), "geometry_json": None},
        {
            "feature_id": _county_id(3, 3),
            "geometry_json": '{"type": "Point", "coordinates": [3.5, 3.5]}',
        },
        {"feature_id": "trailing", "geometry_json": grid[0]["geometry_json"] + "}"},
    ]


def _make_landing_files() -> list[dict]:
    initial = [
        record("1"),
        record("1", "12.5"),
        record("2", "NaN"),
        record("3", None),
        record("4"),
        {},
    ]
    updated = [
        record(
            "1",
            "12.50",
            year=2023,
            totalpopulation=77,
            release_note='[draft] "é"',
            **{'say "a" b': True},
        ),
        record(
            "2", "NaN", geolocation={"type": "Point", "coordinates": [-100.1234567, 40]}
        ),
        record(
            "3",
            "1",
            geolocation={"coordinates": ["7", 8.5]},
            statedesc=None,
            tags=[1, "a"],
        ),
        record(
            "00000",
            "55.5",
            geolocation="unknown",
            Year="1999",
            GeoLocation=0,
            stamp="mine",
            **{"": 1, "a.b": 2},
        ),
        record("5", stateabbr="US", year="n/a"),
    ]
    late_arrival = {"arrived_at": datetime(2025, 3, 9, 2, 30)}
    return [
        *(
            page("steady", 1, 0, initial[:4]),
            page("steady", 1, 1, initial[4:], **late_arrival),
            manifest("steady", 1, 6, [0, 1, 1]),
        ),
        *(
            page("steady", 2, 0, json.dumps(updated, indent=2)),
            manifest("steady", 2, 5, [0]),
        ),
        page(
            "steady",
            2,
            7,
            "<html>",
            arrived_at=late_arrival["arrived_at"] + timedelta(9),
        ),
        *(page("steady", 3, 0, initial), manifest("steady", 3, 6, [0])),
        *(
            page("steady", 4, 0, updated),
            page("steady", 4, 10000, initial),
            manifest("steady", 4, 5, [0]),
        ),
        *(
            page("pause", 1, 0, initial),
            manifest("pause", 1, 6, [0]),
            manifest("pause", 2, 0, []),
        ),
        *(
            page("pause", 3, 0, initial),
            page("pause", 3, 1, []),
            manifest("pause", 3, 6, [0, 1]),
        ),
        page("pause", 4, 0, updated),
        *(
            page("emptied", 1, 0, initial),
            manifest("emptied", 1, 7, [0]),
            manifest("emptied", 2, 0, []),
        ),
        page(
            "damaged",
            1,
            0,
            [record("6"), 17, None, [], True, "text", '{"year": "2023"}', record("7")],
        ),
        *(
            page("damaged", 1, n, text)
            for n, text in enumerate(["", "{}", "[{}", "[{}] x", "[{}][{}]", "null"], 1)
        ),
        page("damaged", 1, 7, [None, record("8")]),
        manifest("damaged", 1, 3, range(8)),
        *(page("gappy", 1, 0, initial), manifest("gappy", 1, 6, [0])),
        *(
            page("gappy", 2, 0, initial),
            manifest(
                "gappy", 2, 6, [0, 1, "manifest.json", f"../{stamp(1)}/page_0000.json"]
            ),
        ),
        *(
            manifest("unsure", week, total, [0])
            for week, total in enumerate(["1", 1.0, None], 1)
        ),
        manifest("unsure", 4, 1, [None]),
        *(
            manifest("_cut: 100%", 1, 1, [1.5]),
            manifest("_cut: 100%", 2, 0, [], body='{"total_records": 0, "pages": []'),
        ),
        *(
            manifest("_cut: 100%", 3, 0, [], body=""),
            manifest("_cut: 100%", 4, 0, [], body="[]"),
        ),
        *(
            page("stranger", week, 0, records)
            for week, records in enumerate([initial, updated], 1)
        ),
        *(manifest("stranger", 1, 6, [0]), manifest("stranger", 2, 5, [0])),
    ]


def build() -> dict[str, list[dict]]:
    """Return the rows of each input table, keyed by table name."""
    rng = random.Random(7)
    estimates = _make_estimates(rng)
    files = _make_landing_files()
    payloads = [
        json.dumps(
            {
                key: value
                for key, value in row.items()
                if value is not None and key != "_loaded_at"
            }
        )
        for row in estimates
    ]
    row_ids = rng.sample(range(-100, 3 * len(payloads)), len(payloads))
    registered_datasets = [
        "steady",
        "pause",
        "emptied",
        "damaged",
        "gappy",
        "unsure",
        "_cut: 100%",
        "never",
    ]
    return {
        "raw_estimates": estimates,
        "portal_records": [
            {"row_id": row_id, "payload": payload}
            for row_id, payload in zip(row_ids, payloads, strict=True)
        ],
        "snapshot_pages": [file for file in files if "file_name" in file],
        "snapshot_manifests": [file for file in files if "file_name" not in file],
        "dataset_registry": [
            {"dataset_id": name, "dataset_name": f"{name} set"}
            for name in registered_datasets
        ],
        "county_boundaries": _make_boundaries(),
    }
