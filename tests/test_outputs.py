"""Tests for job outputs: reports, end-to-end runs and overwrite behavior on reruns."""

from types import SimpleNamespace

import pandas as pd
import pytest
from barcast.plans import past_runs
from barcast.sources.outputs import write_csv
from barcast.workspace import new_temp_path, get_shared_dir
from tests.support import (
    override_conf,
    numbered,
    read_csv_folder,
)


def read_dir_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_reports_are_partitioned_by_run_and_sorted_by_rank(spark, small_data, tmp_path):
    for _ in range(2):
        reports_pdf = past_runs.ranked_reports(
            spark, small_data, str(tmp_path)
        ).toPandas()
    for run_id, run_pdf in reports_pdf.sort_values("report_rank").groupby("run_id"):
        written_rows = read_csv_folder(tmp_path / "reports" / f"run_id={run_id}")
        assert [row["ticker"] for row in written_rows] == run_pdf.ticker.tolist()


def test_write_csv_preserves_text_and_order_across_part_files(spark, tmp_path):
    df = spark.range(500).selectExpr("499 - id AS place", """' a,"b" ' AS text""")
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_csv(df, str(tmp_path), "rows", order=["place"])
    assert len(list((tmp_path / "rows").glob("part-*"))) > 1
    assert read_csv_folder(tmp_path / "rows") == [
        {"place": str(rank), "text": ' a,"b" '} for rank in range(500)
    ]


def test_write_csv_does_not_overwrite_dir_with_unrelated_files(spark, tmp_path):
    (tmp_path / "metrics").mkdir()
    (tmp_path / "metrics" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "metrics")
    assert (tmp_path / "metrics" / "notes.txt").exists()


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "scratch").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
