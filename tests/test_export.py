"""Tests for CSV exports, read back with Python's built-in CSV reader."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shirepulse.plans.export import HEADERS, export_all_slices, export_slice
from shirepulse.storage import files
from tests.rows import LARGE_DATA_CONF, record, settings, make_staged_df

DIABETES = "county_health_DIABETES_2023.csv"


def read_records(folder: Path) -> list[list[str]]:
    records = []
    for part_file in sorted(folder.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == HEADERS
        records += rows
    return records


def test_export_writes_standard_csv_sorted_by_value(spark, tmp_path):
    rows = [
        record("04", None, locationname="", totalpopulation=None),
        record("03", "5", locationname="two\nlines", statedesc="cr\ronly"),
        record("02", "12.5", locationname='Peña, "Old"', statedesc=" padded "),
        record("01", "NaN", locationname="back\\slash"),
    ]
    export_slice(make_staged_df(spark, rows), 2023, "DIABETES", str(tmp_path))
    (part_file,) = (tmp_path / DIABETES).glob("*.csv")
    assert part_file.read_bytes().decode() == (
        "FIPS,County,State,State Name,Population,Prevalence (%)\n"
        "01,back\\slash,QA,Quland,1000,\n"
        '02,"Peña, ""Old""",QA, padded ,1000,12.5\n'
        '03,"two\nlines",QA,"cr\ronly",1000,5.0\n'
        "04,,QA,Quland,,\n"
    )


def test_part_files_are_sorted_and_smaller_rerun_overwrites_them(spark, tmp_path):
    with settings(spark, LARGE_DATA_CONF):
        export_slice(
            make_staged_df(spark, (record(str(n), str(n)) for n in range(100))),
            2023,
            "DIABETES",
            str(tmp_path),
        )
    assert len(list((tmp_path / DIABETES).glob("*.csv"))) > 1
    assert [row[0] for row in read_records(tmp_path / DIABETES)] == [
        str(n) for n in reversed(range(100))
    ]

    (tmp_path / DIABETES / "notes.txt").write_text("mine")
    export_slice(make_staged_df(spark, [record("7")]), 2023, "DIABETES", str(tmp_path))
    assert [row[0] for row in read_records(tmp_path / DIABETES)] == ["7"]
    assert [path.read_text() for path in tmp_path.rglob("notes.txt")] == ["mine"]


def test_failed_export_preserves_previous_output(spark, tmp_path):
    export_slice(make_staged_df(spark, [record("7")]), 2023, "DIABETES", str(tmp_path))
    with pytest.raises(PySparkException):
        export_slice(
            make_staged_df(spark, [record(year="soon")]),
            2023,
            "DIABETES",
            str(tmp_path),
        )
    assert [row[0] for row in read_records(tmp_path / DIABETES)] == ["7"]


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_export_never_mixes_old_and_new_rows_in_a_slice(
    spark, catalog, tmp_path, monkeypatch, moves
):
    def run_export(name: str) -> None:
        rows = [
            record(str(n), str(n), measureid=m, locationname=name)
            for n in range(50)
            for m in ("COPD", "LPA")
        ]
        with settings(spark, LARGE_DATA_CONF):
            export_all_slices(make_staged_df(spark, rows), catalog, str(tmp_path))

    def read_county_names() -> list[list[str]]:
        return [
            [row[1] for row in read_records(folder)]
            for folder in tmp_path.glob("*.csv")
        ]

    run_export("old")
    remaining_renames = [files.rename] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "rename", lambda *paths: remaining_renames.pop()(*paths))
        run_export("new")
    assert read_county_names() and all(
        names in (["old"] * 50, ["new"] * 50) for names in read_county_names()
    )
    run_export("new")
    assert read_county_names() == [["new"] * 50] * 2


def test_all_slices_are_sorted_and_stale_slice_is_emptied(spark, catalog, tmp_path):
    rows = [
        record(str(n), str(n), measureid=name)
        for n in range(50)
        for name in ["DIABETES", "COLON_SCREEN", "GOUT"]
    ]
    with settings(spark, LARGE_DATA_CONF):
        export_all_slices(make_staged_df(spark, rows), catalog, str(tmp_path))
    screening_dir, diabetes_dir = sorted(tmp_path.glob("*.csv"))
    assert (screening_dir.name, diabetes_dir.name) == (
        "county_health_COLON_SCREEN_2023.csv",
        DIABETES,
    )
    for folder in (screening_dir, diabetes_dir):
        assert [row[0] for row in read_records(folder)] == [
            str(n) for n in reversed(range(50))
        ]

    export_all_slices(make_staged_df(spark, rows[:1]), catalog, str(tmp_path))
    assert (len(read_records(screening_dir)), len(read_records(diabetes_dir))) == (0, 1)
