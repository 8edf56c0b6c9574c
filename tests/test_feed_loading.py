"""Tests that feed files load atomically, exactly once, and are not reread. Invalid lines are synthetic."""

from pathlib import Path

import pytest

from shelfline.plans.warehouse.feed_loading import feed_ledger_job, feed_load_job
from shelfline.sources.feed_files import FeedFolder, FeedLineSource
from shelfline.sources.warehouse import Warehouse
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows
from tests.support.faults import stopping

STORED_PRODUCTS = [build.product(41, "old", price=1)]
VALID_LINES = build.file_lines(
    build.feed_path(1, 0), {"url": "a", "weight": 1.5}, "", {"url": "a"}
)
INVALID_LINES = build.file_lines(
    build.feed_path(1, 1), {"url": "b"}, {"url": "c", "price": "9"}, "cut"
)
BLANK_LINES = build.file_lines(build.feed_path(1, 2), " ", "")
LATER_RUN_LINES = build.file_lines(build.feed_path(2), {"url": "d"})


@pytest.fixture(params=[FeedLineSource, FeedFolder])
def deliver(request, make_tables, tmp_path, monkeypatch):
    """Return a factory that builds job options from feed lines. ``opened`` records the files per read."""
    original_lines = request.param.lines
    root = tmp_path / "crawler"

    def spy_lines(source, file_paths):
        lines_df = original_lines(source, file_paths)
        assert len(lines_df.inputFiles()) == len(file_paths)
        make_options.opened.append(
            sorted(set(collect_sorted_column(lines_df, "file_path")))
        )
        return lines_df

    def make_options(lines):
        if request.param is FeedLineSource:
            return {
                "data_dir": make_tables(products=STORED_PRODUCTS, feed_lines=lines).dir
            }
        for path in {line["file_path"] for line in lines}:
            file_lines = [line["line"] for line in lines if line["file_path"] == path]
            write(root / path, "\n".join(file_lines))
        return {
            "data_dir": make_tables(products=STORED_PRODUCTS).dir,
            "feed_root": str(root),
        }

    make_options.opened = []
    monkeypatch.setattr(request.param, "lines", spy_lines)
    return make_options


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, "utf-8", newline="")


def test_files_load_atomically_and_exactly_once(spark, deliver, workspace):
    for lines in (
        VALID_LINES + INVALID_LINES,
        VALID_LINES + INVALID_LINES + LATER_RUN_LINES,
    ):
        loaded_df = feed_load_job(spark, out_dir=workspace.root, **deliver(lines))
    assert collect_sorted_column(loaded_df, "url") == ["a", "a", "d"]
    rows_in_load_order = sorted(
        collect_rows(Warehouse(workspace).read()), key=lambda row: row["row_id"]
    )
    assert [row["url"] for row in rows_in_load_order] == ["old", "a", "a", "d"]
    assert len({row["row_id"] for row in rows_in_load_order}) == 4
    assert collect_rows(workspace.report("rejected_feeds").read()) == [
        {
            "file_path": build.feed_path(1, 1),
            "lines": 3,
            "bad_lines": 2,
            "reason": "malformed: cut",
        }
    ]


def test_incremental_load_reads_only_new_and_rejected_files(spark, deliver, workspace):
    valid_path, invalid_path, blank_path, later_path = (
        rows[0]["file_path"]
        for rows in (VALID_LINES, INVALID_LINES, BLANK_LINES, LATER_RUN_LINES)
    )
    all_lines = VALID_LINES + BLANK_LINES + LATER_RUN_LINES + INVALID_LINES
    corrected_lines = all_lines[:-2]
    for lines in (
        VALID_LINES + BLANK_LINES + INVALID_LINES,
        all_lines,
        corrected_lines,
        corrected_lines,
    ):
        ledger_df = feed_ledger_job(spark, out_dir=workspace.root, **deliver(lines))
    assert deliver.opened == [
        [valid_path, invalid_path, blank_path],
        [invalid_path, later_path],
        [invalid_path],
    ]
    loaded_df = ledger_df.where("status = 'loaded'").select("file_path", "lines")
    assert dict(loaded_df.collect()) == {
        valid_path: 2,
        invalid_path: 1,
        blank_path: 0,
        later_path: 1,
    }
    assert workspace.report("rejected_feeds").read().isEmpty()


@pytest.mark.parametrize("after", [False, True])
def test_backlog_loads_in_bounded_batches_and_resumes_after_failure(
    spark, deliver, workspace, settings, after
):
    settings({"spark.shelfline.feeds.filesPerLoad": "2"})
    paths = [build.feed_path(n % 2, n) for n in range(5)]
    options = deliver([build.file_lines(path, {"url": path})[0] for path in paths])
    with stopping(Warehouse, "load", call=2, after=after):
        feed_load_job(spark, out_dir=workspace.root, **options)
    loaded_df = feed_load_job(spark, out_dir=workspace.root, **options)
    assert collect_sorted_column(loaded_df, "url") == sorted(paths)
    assert list(map(len, deliver.opened)) == ([2, 2, 1] if after else [2, 2, 2, 1])


def test_feed_files_load_directly_from_directory(spark, make_tables, tmp_path):
    write(
        tmp_path / "crawler" / build.feed_path(3, 7),
        '{"url": "é", "weight": 2.50}\r\n\n',
    )
    loaded_df = feed_load_job(
        spark, make_tables().dir, feed_root=str(tmp_path / "crawler")
    )
    expected = dict(
        file_path=build.feed_path(3, 7), run_ts=build.RUNS[3], url="é", weight="2.50"
    )
    assert_same_rows(loaded_df.select(*expected), [expected])


def test_nested_feed_files_are_identified_by_full_path(spark, make_tables, tmp_path):
    line_by_crawler = {
        "a": '{"url": "a"}',
        "b": '{"url": "b"}],"x":[1',
        "c": "{}",
        "{a,b}*[c]": "{}",
    }
    for crawler, line in line_by_crawler.items():
        write(tmp_path / "a +%" / "feeds" / crawler / build.feed_path(0), line)
    loaded_df = feed_load_job(
        spark, make_tables().dir, feed_root=str(tmp_path / "a +%")
    )
    expected = [
        f"feeds/{name}/{build.feed_path(0)}" for name in line_by_crawler if name != "b"
    ]
    assert collect_sorted_column(loaded_df, "file_path") == expected
