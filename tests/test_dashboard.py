"""Tests for dashboard cards, chart, table, map and colour ranges using hand-built rows."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from shirepulse.errors import UnknownMeasureError
from shirepulse.frames import create_literal_df
from shirepulse.functions.display import format_count, format_percent
from shirepulse.operators import dashboard
from shirepulse.queries.dashboard import approx_color_bounds, dashboard_map
from shirepulse.queries.models import model_long_measures
from tests.compare import assert_same_rows
from tests.rows import (
    LARGE_DATA_CONF,
    record,
    settings,
    make_square,
    make_staged_df,
    write_tables,
)


def test_format_percent_matches_python_rounding(spark):
    values = [n / 200 for n in range(-100, 20_001)] + [1234.56]
    formatted = (
        create_literal_df(spark, zip([*values, None]), "value double")
        .select(format_percent("value"))
        .collect()
    )
    assert [text for (text,) in formatted] == [f"{value:.1f}%" for value in values] + [
        "N/A"
    ]


def test_format_count_adds_thousands_separators(spark):
    counts_df = create_literal_df(spark, zip([0, 999, 1234567]), "n bigint")
    assert_same_rows(
        counts_df.select(format_count("n")), zip(["0", "999", "1,234,567"])
    )


def test_cards_default_to_latest_year_across_measures(spark, catalog):
    rows = [
        record("1", "12.35"),
        record("2", "NaN"),
        record("3", None),
        record("1", year="2024", measureid="COPD"),
    ]
    args = make_staged_df(spark, rows), catalog, "Health Outcomes", "Diabetes"
    assert_same_rows(
        dashboard.build_summary_cards(*args),
        [(2024, "DIABETES", 0, 0, None, None, "0", "0", "N/A", "N/A")],
    )
    assert_same_rows(
        dashboard.build_summary_cards(*args, 2023),
        [(2023, "DIABETES", 3, 1, 12.35, 12.35, "3", "1", "12.3%", "12.3%")],
    )


def test_unknown_measure_or_sort_column_raises(spark, catalog):
    with pytest.raises(UnknownMeasureError):
        dashboard.build_summary_cards(
            make_staged_df(spark, []), catalog, "Prevention", "Diabetes"
        )
    with pytest.raises(ValueError, match="Sort by"):
        dashboard.build_county_table(
            make_staged_df(spark, []), 2023, "DIABETES", sort_by="height"
        )


def test_colour_range_is_interpolated(spark):
    staged_df = make_staged_df(
        spark,
        [record(str(n), value) for n, value in enumerate(["1", "2", "4", "10", None])],
    )
    assert_same_rows(
        dashboard.summarise_slices(staged_df),
        [(2023, "DIABETES", 5, 4, 4.25, 10.0, 1.15, 9.1)],
    )


def test_top_counties_break_ties_by_smallest_id(spark):
    ids = [f"{n:02d}" for n in range(25)]
    top_rows = dashboard.get_top_counties(
        make_staged_df(spark, map(record, reversed(ids))), 2023, "DIABETES"
    ).collect()
    assert [(row.rank_no, row.locationid) for row in top_rows] == list(
        enumerate(ids[:20], 1)
    )


def test_bars_stack_rows_with_same_label(spark):
    rows = [
        record("1", "9", locationname=None),
        record("2", "8"),
        *(record(n, "5", locationname="Ash") for n in "34"),
    ]
    top_df = dashboard.get_top_counties(make_staged_df(spark, rows), 2023, "DIABETES")
    assert_same_rows(
        top_df.select("rank_no", "county_label", "bar_total", "bar_pos"),
        [
            (1, None, None, None),
            (2, "Shire 2, QA", 8.0, 1),
            (3, "Ash, QA", 10.0, 2),
            (4, "Ash, QA", 10.0, 2),
        ],
    )


def test_table_row_numbers_are_global_in_both_sort_orders(spark):
    rng = random.Random(1)
    rows = [
        record(
            f"{n:03d}",
            rng.choice(["NaN", None, "1", "2"]),
            totalpopulation=rng.choice([None, "5", "6"]),
        )
        for n in range(200)
    ]
    with settings(spark, LARGE_DATA_CONF):
        staged_df = make_staged_df(spark, rows + rows[:1] * 100)
        table = sorted(
            dashboard.build_county_table(
                staged_df, 2023, "DIABETES", "population", descending=True
            ).collect()
        )
    sort_rank = {"nan": 0, "2.0": 1, "1.0": 2, "None": 3}
    assert table == sorted(
        table, key=lambda row: (sort_rank[str(row.prevalence_pct)], row.fips)
    )
    assert [row.default_pos for row in table] == list(range(1, 301))
    assert [
        row.sorted_pos for row in sorted(table, key=lambda row: -(row.population or 0))
    ] == list(range(1, 301))


def test_map_reads_boundaries_from_geojson_feature_collection(spark, tmp_path):
    geometries = {
        "01": {"type": "Polygon", "coordinates": [make_square(0.5, 0)]},
        "02": {
            "type": "MultiPolygon",
            "coordinates": [[make_square(2, 0)], [make_square(4, 0)]],
        },
    }
    features = [
        {
            "id": county_id,
            "properties": {"NAME": "Ash", "AREA": 1.5},
            "geometry": geometries.get(county_id),
        }
        for county_id in ["01", "02", "03"]
    ]
    path = tmp_path / "map.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    data_dir = write_tables(
        tmp_path,
        raw_estimates=map(record, ["01", "02", "03", "1"], ["1", "2", "4", "10"]),
    )
    map_df = dashboard_map(spark, data_dir, geojson=str(path))
    assert {
        row.locationid: json.loads(row.geometry_json) for row in map_df.collect()
    } == geometries
    assert_same_rows(map_df.select("color_low", "color_high"), [(1.15, 9.1)] * 2)


def test_approx_color_bounds_stay_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in (
        model_long_measures(spark, data_dir)
        .select("stateabbr", "year", "measureid", "data_value")
        .collect()
    ):
        if None not in tuple(row) and not math.isnan(row.data_value):
            groups["state", *row[:3]].append(row.data_value)
            groups["nation", None, *row[1:3]].append(row.data_value)
    actual = approx_color_bounds(spark, data_dir).collect()
    assert_same_rows(
        (row[:5] for row in actual),
        ((*key, len(values)) for key, values in groups.items()),
    )
    for row in actual:
        values = np.array(groups[row[:4]])
        assert (
            values.min()
            <= row.color_low
            <= row.median_pct
            <= row.color_high
            <= values.max()
        )
        for quantile, estimate in zip([0.05, 0.5, 0.95], row[5:], strict=True):
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1
