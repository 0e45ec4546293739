"""Tests for the command-line interface."""

import pytest

from tablewright import cli
from tablewright.operators.clustering.reports import with_cluster_label
from tests.helpers import assert_same_rows


def test_job_writes_result_and_side_outputs(spark, small_data, outputs, capsys):
    cli.main(
        [
            "cluster_flowers_three_features",
            "--data-dir",
            small_data,
            "--output-dir",
            outputs.folder,
            "--k",
            "4",
        ]
    )
    assert (
        outputs.read("cluster_flowers_three_features").count()
        == outputs.read("centres").count()
        == 4
    )
    assert "cluster_3" in capsys.readouterr().out


def test_job_without_side_outputs_writes_result(spark, small_data, outputs):
    cli.main(["head_rows", "--data-dir", small_data, "--output-dir", outputs.folder])
    assert outputs.read("head_rows").count() == 5


def test_saved_model_reproduces_training_cluster_sizes(spark, small_data, outputs):
    dir_args = ["--data-dir", small_data, "--output-dir", outputs.folder]
    cli.main(["fit_segments", *dir_args, "--k", "4"])
    cli.main(["stream_assign_segments", *dir_args, "--model-from", outputs.folder])
    cluster_sizes_df = (
        outputs.read("stream_assign_segments").dropna().groupBy("cluster").count()
    )
    assert_same_rows(
        cluster_sizes_df,
        with_cluster_label(outputs.read("fit_segments")).select("cluster", "num_rows"),
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert "stream_monthly_error" in parser.format_help()
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--data-dir" in capsys.readouterr().out
