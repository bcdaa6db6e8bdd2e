"""Tests for catalog tables, snapshot tables, exports and per-environment table names."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, floor, lit

from spendlens.sources import files, reports
from spendlens.sources.environments import Environments
from spendlens.sources.snapshots import SnapshotTable
from tests.support import collect_sorted_rows, collect_sorted_values


def inject_failure(df):
    """Return a DataFrame that fails partway through evaluation to simulate an interrupted run."""
    return df.withColumn(
        "id", expr("IF(id < 2, id, raise_error('the run was stopped'))")
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwrite_replaces_data_schema_and_partitioning(
    spark, workspace, table_format
):
    workspace = replace(workspace, table_format=table_format)
    workspace.overwrite(
        "result", spark.range(4).withColumn("half", col("id") % 2), ["half"]
    )
    result_df = workspace.overwrite("result", spark.sql("SELECT 'x' AS name"))
    assert (result_df.columns, collect_sorted_rows(result_df)) == (["name"], [("x",)])
    assert workspace.metadata("result")["Provider"] == table_format


def test_new_catalog_discovers_existing_tables(spark, workspace, tmp_path):
    workspace = replace(workspace, folder=str(tmp_path / "with space"))
    input_df = spark.range(4).withColumn("half", col("id") % 2)
    saved_df = workspace.overwrite("result", input_df, ["half"])
    restarted = replace(workspace, namespace=f"{workspace.namespace}_restarted")
    assert collect_sorted_rows(restarted.read("result")) == collect_sorted_rows(
        saved_df
    )
    assert collect_sorted_rows(
        spark.table(restarted.full_name("result"))
    ) == collect_sorted_rows(saved_df)
    assert restarted.overwrite("result", spark.range(1)).count() == 1


def test_workspaces_sharing_a_namespace_are_isolated(spark, workspace, tmp_path):
    workspace.overwrite("result", spark.range(1))
    replace(workspace, folder=str(tmp_path / "other")).overwrite(
        "result", spark.range(2)
    )
    assert workspace.read("result").count() == 1


def test_partially_written_table_is_not_reused(spark, workspace):
    workspace.overwrite("result", spark.range(9))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        workspace.materialize(
            "result", lambda: inject_failure(spark.range(4)), refresh=True
        )
    with pytest.raises(LookupError):
        workspace.read("result")
    result_df, rebuilt = workspace.materialize("result", lambda: spark.range(4))
    assert (rebuilt, result_df.count()) == (True, 4)


@pytest.fixture
def table(spark, tmp_path):
    snapshot_table = SnapshotTable(
        spark, str(tmp_path), "id bigint, value int", floor(col("id") / 10)
    )
    rows = [(1, 0), (2, 0), (None, 0), (11, 0), (21, 0)]
    snapshot_table.upsert(spark.createDataFrame(rows, snapshot_table.schema), ["id"])
    return snapshot_table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    parts_before = table.current().parts
    changes_df = spark.createDataFrame(
        [(2, 5), (3, 5), (None, 5), (11, -1), (31, -1)], table.schema
    )
    for _ in range(2):
        table.upsert(changes_df, ["id"], keep=col("value") >= 0)
        assert collect_sorted_rows(table.read()) == [
            (None, 5),
            (1, 0),
            (2, 5),
            (3, 5),
            (21, 0),
        ]
    assert table.current().parts["2"] == parts_before["2"]
    assert f"{table.folder}/{parts_before['1'][0]}" in table.superseded_folders()
    assert f"{table.folder}/{parts_before['2'][0]}" not in table.superseded_folders()


def test_failed_update_preserves_previous_version(spark, table):
    rows_before = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(["0"], inject_failure(spark.range(4)).withColumn("value", lit(1)))
    assert (
        collect_sorted_rows(SnapshotTable(spark, table.folder, table.schema).read())
        == rows_before
    )


def test_append_batch_is_idempotent_across_compaction(spark, table):
    batch_df = spark.sql("SELECT 22L AS id, 7 AS value")
    table.append_batch(batch_df, 0)
    table.compact()
    table.append_batch(batch_df, 0)
    assert collect_sorted_values(table.read(["2"]), "id") == [21, 22]
    assert len(table.current().parts["2"]) == 1


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    files.publish_json(spark, f"{tmp_path}/1.json", {"writer": "é"})
    with pytest.raises(FileExistsError):
        files.publish_json(spark, f"{tmp_path}/1.json", {"writer": "other"})
    assert files.read_json(spark, f"{tmp_path}/1.json") == {"writer": "é"}


# Synthetic strings that each exercise a CSV reader or writer edge case.
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "\ttab\t",
    "a,b",
    '"',
    '""',
    '"quoted", "twice"',
    "ends in \\",
    '\\"',
    "\n",
    "a\nb\n",
    "a\rb",
    "a\r\nb",
    "#not a comment",
    "null",
    "\\N",
    "a\0b",
    "\ufeffcafé 茶😀",
    "long " * 5000,
]


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    records = [("#a/b", text, n) for n, text in enumerate(EDGE_CASE_STRINGS)] + [
        ("", "x", None)
    ]
    df = spark.createDataFrame(records, "name string, text string, number bigint")
    metadata = {name: {"rule": name * 2} for name in ("#a/b", "", "IDLE")}
    manifest = reports.write_csv_export(str(tmp_path), df, "name", metadata)
    assert collect_sorted_rows(
        reports.read_csv_export(spark, str(tmp_path))
    ) == collect_sorted_rows(df)

    texts_by_sheet = {}
    for entry in manifest["sheets"]:
        assert entry["rule"] == entry["name"] * 2
        [path] = Path(entry["location"].removeprefix("file:")).glob("*.csv")
        with path.open(newline="", encoding="utf-8") as csv_file:
            texts_by_sheet[entry["name"]] = sorted(
                record["text"] for record in csv.DictReader(csv_file)
            )
    assert texts_by_sheet == {
        "#a/b": sorted(text or "" for text in EDGE_CASE_STRINGS),
        "": ["x"],
        "IDLE": [],
    }


def test_rerun_overwrites_export_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for name in ("FIRST", "SECOND"):
        df = spark.range(1).select(lit(name).alias("name"))
        reports.write_csv_export(str(tmp_path), df, "name", {name: {}})
    assert collect_sorted_rows(reports.read_csv_export(spark, str(tmp_path))) == [
        ("SECOND",)
    ]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_report_does_not_overwrite_unrelated_folder(spark, tmp_path):
    (tmp_path / "totals").mkdir()
    with pytest.raises(FileExistsError, match="totals"):
        reports.write_report(spark, str(tmp_path), {"totals": spark.range(1)}, {})
    assert [path.name for path in tmp_path.iterdir()] == ["totals"]


def test_config_resolves_table_name_per_environment(spark, workspace):
    workspace.overwrite("mix_dev", spark.range(3))
    config_json = f'{{"jobs": {{"dev": "{workspace.namespace}", "odd": "a b"}}}}'
    environments = Environments.from_json(config_json, "jobs")
    assert environments.read(spark, "mix", "dev").count() == 3
    assert environments.query(spark, "mix", "dev").count() == 3
    with pytest.raises(ValueError, match="unknown environment 'prod'"):
        environments.read(spark, "mix", "prod")
    with pytest.raises(ValueError, match="unfit"):
        environments.query(spark, "mix", "odd")
    with pytest.raises(ValueError, match="must map"):
        Environments.from_json(config_json, "absent")
