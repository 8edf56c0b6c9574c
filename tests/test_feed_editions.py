"""Tests for atomic feed writes: after a failure at any step, readers see the complete old or new feed."""

import json
from pathlib import Path

import pytest

from shelfline.plans.crawl.catalogue import catalogue_run
from shelfline.plans.warehouse.feed_loading import feed_load_job
from shelfline.sources import feeds
from shelfline.sources.feed_files import FeedFolder
from shelfline.sources.files import FileSystem
from shelfline.sources.tables import read_table
from tests.support import builders as build
from tests.support.compare import collect_sorted_column
from tests.support.faults import stopping

FEED_PATH = "feeds/t_products/20250223-023007"


def read_names_from_all_files(root):
    lines = "".join(
        file.read_text() for file in Path(root, FEED_PATH).glob("*.json")
    ).splitlines()
    return sorted(json.loads(line)["name"] for line in lines)


def read_published_names(spark, root):
    """Return the product names in the feed, asserting that both feed readers agree."""
    source = FeedFolder(spark, root)
    lines = collect_sorted_column(
        source.lines(collect_sorted_column(source.files(), "file_path")), "line"
    )
    names = collect_sorted_column(
        feeds.read_feeds(spark, [f"{root}/{FEED_PATH}"]), "name"
    )
    assert sorted(json.loads(line)["name"] for line in lines) == names
    return names


@pytest.fixture
def write(spark, make_tables, out_dir):
    def write_feed(name):
        input_tables = make_tables(
            products=[build.product(n, "u", name=name) for n in range(6)]
        )
        feeds.write_feeds(
            read_table(spark, input_tables.dir, "products"), out_dir, files=3
        )

    return write_feed


@pytest.mark.parametrize(
    "method, call, after, seen",
    [
        ("move", 1, False, "old"),
        ("move", 3, False, "old"),
        ("touch", 1, False, "old"),
        ("touch", 1, True, "new"),
        ("move", 5, False, "new"),
    ],
)
def test_feed_write_is_atomic_on_failure_at_any_step(
    spark, write, out_dir, method, call, after, seen
):
    write("old")
    with stopping(FileSystem, method, call, after):
        write("new")
    assert read_published_names(spark, out_dir) == [seen] * 6
    write("next")
    assert (
        read_published_names(spark, out_dir)
        == read_names_from_all_files(out_dir)
        == ["next"] * 6
    )


def test_feed_write_avoids_directory_renames_and_preserves_crawler_files(
    spark, write, out_dir, monkeypatch
):
    original_move = FileSystem.move

    def move_only_files(fs, source, target):
        assert not fs.is_folder(source)
        original_move(fs, source, target)

    monkeypatch.setattr(FileSystem, "move", move_only_files)
    write("old")
    Path(out_dir, FEED_PATH, "7.jl").write_text('{"name": "dropped in"}')
    # Simulate a file truncated by an interrupted copy.
    Path(out_dir, FEED_PATH, f"edition-{'0' * 16}-00000.json").write_text('{"na')
    assert read_published_names(spark, out_dir) == ["dropped in", *["old"] * 6]
    write("new")
    assert read_published_names(spark, out_dir) == ["dropped in", *["new"] * 6]
    assert (
        feeds.read_feeds(spark, [f"{out_dir}/{FEED_PATH}"], editions_only=True).count()
        == 6
    )
    assert len(list(Path(out_dir, "_superseded").rglob("*.json"))) == 4


def test_crawls_from_multiple_start_urls_merge_into_one_feed(
    spark, make_tables, out_dir, tmp_path
):
    slugs_by_url = {"left": "ab", "right": "bc"}
    menus = [
        build.capture(
            n, "T", url, build.t_page(build.t_menu(slugs, dict.fromkeys(slugs)))
        )
        for n, (url, slugs) in enumerate(slugs_by_url.items())
    ]
    data_dir = make_tables(**build.t_crawl_tables() | {"category_pages": menus}).dir
    for url in ("left", "right", "left"):
        loaded_df = catalogue_run(spark, data_dir, out_dir, start_url=url)
        assert collect_sorted_column(loaded_df, "name") == list(slugs_by_url[url])
    assert read_names_from_all_files(out_dir) == ["a", "b", "c"]
    loaded_df = feed_load_job(
        spark, data_dir, str(tmp_path / "warehouse"), feed_root=out_dir
    )
    assert collect_sorted_column(loaded_df, "name") == ["a", "b", "c"]
