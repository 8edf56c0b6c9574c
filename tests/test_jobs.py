"""Tests for behavior shared by all jobs and for the command-line interface."""

import json
import re
from configparser import ConfigParser
from pathlib import Path

import pytest

from shelfline import cli
from shelfline.jobs import get_all_jobs
from tests.support.ahead import jobs_ahead
from tests.support.compare import get_executed_plan
from tests.support.tables import write_tables

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def from_nothing(request, spark, tmp_path_factory):
    empty_tables = write_tables(tmp_path_factory.mktemp("empty"))
    with jobs_ahead(request, spark, empty_tables.dir, {}) as results:
        yield results


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(from_nothing, name):
    assert from_nothing[name].result().isEmpty()


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_schema_contract(from_nothing, name):
    contract = ConfigParser()
    contract.read(Path(__file__).with_name("result_columns.ini"))
    columns = [
        tuple(column.split()) for column in re.split(r",\s", contract["jobs"][name])
    ]
    assert from_nothing[name].result().dtypes == columns


@pytest.mark.parametrize("name", ["category_rollup", "top_sellers", "stockout_spells"])
def test_analytics_jobs_prune_description_and_push_down_url_filter(
    spark, sample, settings, name
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_executed_plan(JOBS[name](spark, sample.dir))
    assert "description" not in plan and "PushedFilters: [IsNotNull(url)]" in plan


def test_top_sellers_applies_partial_limit_before_shuffle(spark, sample):
    assert "10, Partial" in get_executed_plan(JOBS["top_sellers"](spark, sample.dir))


def test_job_parameters_map_to_cli_options():
    argv = "catalogue_run in --out-dir out --workers 4 --dry-run".split()
    assert vars(cli.build_parser().parse_args(argv)) == {
        "job": JOBS["catalogue_run"],
        "data_dir": "in",
        "save": None,
        "out_dir": "out",
        "workers": 4,
        "dry_run": True,
        "attempt": None,
        "start_url": None,
        "table": None,
    }


def test_help_lists_every_job():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return cli.main


def test_save_option_writes_result_as_parquet(spark, awkward, out_dir, main):
    assert main(["widen_open_ranges", awkward.dir, "--save", out_dir]) == 0
    result = JOBS["widen_open_ranges"](spark, awkward.dir)
    assert spark.read.parquet(out_dir).count() == result.count()


def test_failure_logs_json_summary_and_exits_with_status_1(tmp_path, capsys, main):
    assert main(["top_sellers", str(tmp_path)]) == 1
    summary = json.loads(capsys.readouterr().err.splitlines()[-1])
    assert (summary["severity"], summary["job"]) == ("ERROR", "top_sellers")
    assert "products.parquet" in summary["message"]
