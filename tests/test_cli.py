"""Tests for the CLI, run in-process with the test Spark session."""

import inspect

import pytest

from tests.feeds import append_file, timestamp_at, collect_sorted_rows
from tickloom.catalog import discover_jobs
from tickloom.cli import STAGES, build_parser, main


def test_chain_with_custom_horizons_writes_to_configured_store(
    spark, tmp_path, monkeypatch
):
    prices = {1: 98, 2: 100, 3: 102, 5: 104}
    format_body = '{{"symbol":"A","price":"{}"}}'.format
    polls = [
        (time, "A", timestamp_at(time), 200, 9, format_body(price))
        for time, price in prices.items()
    ]
    append_file(tmp_path / "responses", "poll_responses", polls)
    monkeypatch.setenv("TICKLOOM_STORE", str(tmp_path / "store"))
    option_names = ("responses", "ticks", "statistics", "scores", "checkpoint")
    path_args = [f"--{name}={tmp_path / name}" for name in option_names]
    main(
        ["stream", "chain", *path_args, "--horizons=quick=15s", "--slide=5s", "--drain"]
    )
    collection_df = spark.read.parquet(
        str(tmp_path / "store" / "collection=price-zscore-quick")
    )
    documents = collect_sorted_rows(
        collection_df, "timestamp", "symbol", "window", "zscore_price"
    )
    assert documents == [(5, "A", "quick", 2.0)]


def test_run_command_writes_job_result(spark, awkward_feed, tmp_path):
    main(
        [
            "run",
            "price_bars",
            awkward_feed,
            "--horizons=2m,1d",
            f"--result={tmp_path}/bars",
        ]
    )
    labels_df = spark.read.parquet(f"{tmp_path}/bars").select("window_label").distinct()
    assert collect_sorted_rows(labels_df) == [("1d",), ("2m",)]


@pytest.mark.parametrize(
    ("mode", "functions"),
    [
        ("stream", {name: stage.start for name, stage in STAGES.items()}),
        ("run", discover_jobs()),
    ],
)
def test_every_parameter_has_cli_option(mode, functions, capsys):
    parser = build_parser()
    for name, function in functions.items():
        with pytest.raises(SystemExit):
            parser.parse_args([mode, name, "--help"])
        usage = capsys.readouterr().out.replace("-", "_")
        injected_params = {"spark", "run", "store", "data_dir"}
        for parameter in (
            inspect.signature(function).parameters.keys() - injected_params
        ):
            assert f"__{parameter}" in usage, f"{name} has no option for {parameter}"
