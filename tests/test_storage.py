"""Tests that table writes are atomic and that a run deletes only its own scratch data."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shirepulse.errors import ShirepulseError
from shirepulse.frames import create_literal_df
from shirepulse.storage import files, scratch
from shirepulse.storage import table as table_module
from shirepulse.storage.commits import CommitLog
from shirepulse.storage.parts import MultipartTable
from shirepulse.storage.table import Table
from shirepulse.storage.warehouse import MART, Warehouse
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "key string, value int")


def test_table_can_be_replaced_from_its_own_rows(table, rows):
    assert not table.exists()
    table.replace(rows(("a", 1)))
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(original_df, [("a", 1)])
    assert table.superseded_folders() == [f"{table.root}/v00000001"]


def test_failed_or_uncommitted_write_leaves_table_unchanged(table, rows, monkeypatch):
    table.append(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.raise_error("stop").cast("int"))
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write", Mock(side_effect=OSError))
        table.append(rows(("b", 2)))
    table.append(rows(("c", 3)))
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])


def test_replayed_batch_is_skipped(table, rows):
    for batch_id in [0, 0, 1, 1]:
        table.append(rows(("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_upsert_keeps_latest_row_per_key_across_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    expected = {}
    for batch_id, keys in enumerate(
        [["a", "b", None], ["b"], ["b", None, "c"], [], ["a"], ["a", "d"]]
    ):
        table.upsert(rows(*((key, batch_id) for key in keys)), ["key"], batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert_same_rows(table.read(), expected.items())
        assert len(table.folders()) <= 3
    with pytest.raises(ShirepulseError, match="not both"):
        table.append(rows(("a", 9)))


def test_small_appends_are_compacted_without_rewriting_large_initial_write(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    expected = [("first", n) for n in range(100)]
    table.append(rows(*expected))
    (initial_folder,) = table.folders()
    for n in range(9):
        expected.append(("later", n))
        table.append(rows(expected[-1]))
    assert table.folders()[0] == initial_folder and len(table.folders()) <= 3
    assert table.written_rows() == len(expected)
    assert_same_rows(table.read(), expected)


def test_replace_parts_overwrites_only_listed_parts_and_merges_schemas(
    spark, tmp_path, rows
):
    table = MultipartTable(spark, str(tmp_path))
    table.replace_parts(
        rows(("", 1), ("a/b=%", 2), ("c", 3)),
        F.col("key"),
        {"": "x", "a/b=%": "x", "c": "x"},
    )
    unchanged_folder = table.folders()[""]
    variant_df = rows(("c", 4)).withColumns(
        {"value": F.parse_json(F.lit("[4]")), "note": F.lit("new")}
    )
    table.replace_parts(variant_df, F.col("key"), {"a/b=%": "y", "c": "y"})
    assert (table.labels(), table.folders()[""]) == (
        {"": "x", "a/b=%": "y", "c": "y"},
        unchanged_folder,
    )
    assert_same_rows(
        table.read().withColumn("value", F.to_json("value")),
        [("", "1", None), ("c", "[4]", "new")],
    )
    assert table.read(["a/b=%", "unknown"]).isEmpty()


def test_parts_share_files_and_are_replaced_independently(spark, tmp_path, rows):
    table = MultipartTable(spark, str(tmp_path))
    values = {str(n): n for n in range(200)}
    table.replace_parts(rows(*values.items()), F.col("key"), dict.fromkeys(values))
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    assert len(original_files) <= 16

    table.replace_parts(
        rows(("7", -7), ("9", -9), (None, 0)), F.col("key"), dict.fromkeys(["7", "8"])
    )
    values["7"] = -7
    del values["8"]
    assert_same_rows(table.read(), values.items())
    assert_same_rows(table.read(["7", "8", "9"]), [("7", -7), ("9", 9)])
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_replace_parts_preserves_columns_that_collide_with_internal_names(
    spark, tmp_path, rows
):
    table = MultipartTable(spark, str(tmp_path))
    input_df = rows(("a", 1)).withColumns(
        {"_Group": F.lit("mine"), "tag": F.lit("too")}
    )
    table.replace_parts(input_df, F.col("key"), {"a": None})
    assert table.read().columns == input_df.columns
    assert_same_rows(table.read(), input_df)


def test_folder_per_part_layout_can_be_read_and_updated(spark, tmp_path, rows):
    parts = {
        name: {"label": "x", "folder": ["v00000001", f"_part={name}"], "schema": 0}
        for name in "ab"
    }
    for name, part in parts.items():
        rows((name, 1)).write.parquet(str(tmp_path.joinpath(*part["folder"])))
    CommitLog(str(tmp_path)).add(
        {"parts": parts, "schemas": [rows().schema.jsonValue()]}
    )
    table = MultipartTable(spark, str(tmp_path))
    table.replace_parts(rows(("b", 2)), F.col("key"), {"b": "y"})
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("uri", ["/data/a:b", "file:/data/a:b", "file:///data/a:b"])
def test_only_paths_and_file_uris_are_local(uri):
    filesystem, path = files.locate(uri)
    assert (filesystem.type_name, path) == ("local", "/data/a:b")
    with pytest.raises(ShirepulseError, match="cannot reach"):
        files.locate(f"elsewhere:{path}")


def test_catalog_reflects_data_and_schema_changes(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% odd"), "odd_path")
    for published_df in [
        rows(("a", 1)),
        rows(("b", 2)),
        rows(("c", 3)).withColumn("extra", F.lit(True)),
    ]:
        warehouse.publish_table(MART, published_df)
        assert_same_rows(
            spark.sql("SELECT * FROM odd_path_marts.county_health"), published_df
        )


def test_managed_table_of_the_same_name_is_never_dropped(spark, warehouse, rows):
    spark.sql(f"CREATE NAMESPACE {warehouse.prefix}_marts")
    rows(("theirs", 1)).write.saveAsTable(warehouse.sql_name(MART))
    with pytest.raises(ShirepulseError, match="does not belong"):
        warehouse.publish_table(MART, rows(("ours", 2)).drop("value"))
    assert_same_rows(spark.table(warehouse.sql_name(MART)), [("theirs", 1)])


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_data(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    outer_df = scratch.materialize(session.range(3))
    with scratch.scratch_scope():
        scratch.materialize(session.range(4))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ShirepulseError, match=r"spark\.checkpoint\.dir"):
        scratch.new_scratch_folder(cluster_session, "rows")
