"""Tests for crawl job side outputs and options. All captures are synthetic."""

import json
import re
from collections import Counter
from pathlib import Path

import pytest

from shelfline.operators.requests import build_layout_query
from shelfline.plans.crawl import categories, details, page_states, queues
from tests.brute_force.common import get_nested, distinct, group_by, load
from tests.support import builders as build
from tests.support.compare import assert_same_rows, collect_sorted_column, collect_rows


def read_issues(workspace, report_name):
    rows = collect_rows(workspace.report(report_name).read())
    return sorted((row["capture_id"], row["issue"], row["occurrences"]) for row in rows)


def read_json_lines(directory):
    files = Path(directory).rglob("*.json")
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]


def t_menu_capture(capture_id, roots, children, **fields):
    page = build.t_page(build.t_menu(roots, children))
    return build.capture(capture_id, "T", "https://t.example/p", page, **fields)


def test_t_category_job_traverses_depth_first_and_reports_issues(
    spark, make_tables, workspace
):
    tree = dict(
        top=["mid", "gone", "b", "bare"], mid=["b", "a"], a=None, b=None, bare=[]
    )
    pages = [
        t_menu_capture(1, ["top", "gone", "a"], tree),
        t_menu_capture(2, ["a", "loop"], {"a": None, "loop": ["loop", "loop"]}),
        t_menu_capture(3, ["a"], {"a": None}, status=503),
        build.capture(4, "T", "https://t.example/p", "<p>Please wait</p>"),
    ]
    categories.t_category_job(
        spark, make_tables(category_pages=pages * 2).dir, workspace.root
    )
    messages = sorted(
        read_json_lines(f"{workspace.root}/queues/t_categories"), key=lambda m: m["pos"]
    )
    leaves = [(message["category_slug"], message["depth"]) for message in messages]
    assert leaves == [("b", 3), ("a", 3), ("b", 2), ("a", 1)]
    assert read_issues(workspace, "t_categories") == [
        (1, "dangling_link", 2),
        (2, "category_cycle", 1),
        (3, "failed_request", 1),
        (4, "unreadable_page", 1),
    ]


def test_unparseable_page_states_are_quarantined(spark, make_tables, workspace):
    pages = [
        t_menu_capture(1, ["a"], {"a": None}),
        build.capture(2, "T", "u", "window.__cache={"),
    ]
    page_states.page_state_entities(
        spark, make_tables(category_pages=pages).dir, workspace.root
    )
    assert collect_sorted_column(
        workspace.quarantine("page_states").read(), "body"
    ) == ["window.__cache={"]


def test_dangling_links_are_counted_and_fail_strict_mode(spark, make_tables, workspace):
    valid_tables = make_tables(category_pages=[t_menu_capture(1, ["a"], {"a": None})])
    assert (
        page_states.resolve_state_refs(spark, valid_tables.dir, strict=True).count()
        == 1
    )
    invalid_tables = make_tables(
        category_pages=[*valid_tables["category_pages"], t_menu_capture(2, ["a"], {})]
    )
    with pytest.raises(page_states.DanglingLinksError):
        page_states.resolve_state_refs(
            spark, invalid_tables.dir, workspace.root, strict=True
        )
    expected = [{"stage": "category", "links": 2, "dangling": 1}]
    assert collect_rows(workspace.report("state_links").read()) == expected


def test_product_jobs_write_one_feed_per_run_and_report_invalid_responses(
    spark, make_tables, workspace
):
    responses = [
        build.capture(1, "T", "u", [build.t_element("shop", "cup", [[3, 1], [2, 9]])]),
        build.capture(2, "T", "u", build.t_element("shop", "pot"), run=1),
        build.capture(3, "T", "u", '[{"data": '),
        build.capture(4, "B", "u", build.b_summary("P1", brand={"name": "no brand"})),
        build.capture(5, "B", "u", None, 422),
        build.capture(6, "B", "u", build.b_summary("P2"), 503),
    ]
    data_dir = make_tables(detail_replies=responses).dir
    details.t_product_job(spark, data_dir, workspace.root)
    details.b_product_job(spark, data_dir, workspace.root)

    feeds_dir = Path(workspace.root, "feeds")
    variants = sorted(
        read_json_lines(feeds_dir / "t_products/20250223-023007"),
        key=lambda r: r["price"],
    )
    assert [record["options"] for record in variants] == [
        [{"key": "Colour", "value": "Red"}, {"key": "Size", "value": "S"}],
        [{"key": "Colour", "value": "Blue"}],
    ]
    (t_product,) = read_json_lines(feeds_dir / "t_products/20250302-023007")
    assert (
        t_product["strike_price"],
        t_product["stock"],
        t_product["description"],
    ) == (1_250_000, 8, "é\n")
    (b_product,) = read_json_lines(feeds_dir / "b_products/20250223-023007")
    assert (b_product["price"], b_product["weight"], b_product["brand"]) == (
        1999,
        "250.0",
        None,
    )
    assert collect_sorted_column(workspace.queue("b_products:items").read(), "url") == [
        b_product["url"]
    ]
    assert read_issues(workspace, "t_products") == [(3, "unreadable_reply", 1)]
    assert read_issues(workspace, "b_products") == [(6, "failed_request", 1)]


def test_start_url_lists_overwrite_or_append_to_queue(
    spark, make_tables, tmp_path, out_dir
):
    data_dir = make_tables(
        start_url_lines=build.file_lines("a.csv", "url\r", "x/2\r", "x/1\r")
    ).dir
    extra_csv = tmp_path / "more list.csv"
    extra_csv.write_text('\ufeffurl\r\nx/"9,8"\r\n\r\n x/3 \r\n', "utf-8", newline="")
    queues.start_url_queue_job(spark, data_dir, out_dir)
    queues.start_url_queue_job(spark, data_dir, out_dir)
    queue_df = queues.start_url_queue_job(
        spark, data_dir, out_dir, add=True, csv_path=str(extra_csv)
    )
    rows = sorted(collect_rows(queue_df), key=lambda row: row["pos"])
    assert [row["pos"] for row in rows] == [0, 1, 2, 3]
    assert [row["category_code"] for row in rows] == ["2", "1", '"9,8"', "3"]
    assert rows[-1]["file_path"].endswith("/more list.csv")


def test_slug_handover_is_idempotent(spark, make_tables, workspace):
    messages = [
        build.message(1, "t_discovery:start_urls", "old"),
        build.message(2, "t_categories:items", {"category_slug": "new"}),
        build.message(3, "t_categories:items", "plain"),
    ]
    data_dir = make_tables(queue_messages=messages).dir
    first_run_rows = collect_rows(
        queues.slug_handover_job(spark, data_dir, workspace.root)
    )
    assert_same_rows(
        queues.slug_handover_job(spark, data_dir, workspace.root), first_run_rows
    )
    assert [
        row["payload"]
        for row in first_run_rows
        if row["queue_name"].endswith("start_urls")
    ] == ["new"]
    assert collect_sorted_column(
        workspace.quarantine("category_items").read(), "payload"
    ) == ["plain"]
    assert collect_rows(workspace.report("slug_handover").read()) == [
        dict(handed_over=1, quarantined=1)
    ]


def get_queued_product_keys(tables):
    """Yield each product queue message with ``address`` set to (shop, key), or None if either is missing."""
    for row in distinct(tables["queue_messages"], key="message_id"):
        payload = (row["payload"] or "").strip(" \t\r\n")
        url = get_nested(load(payload), "url") if payload.startswith("{") else payload
        path = url.replace("https://t.example/", "") if isinstance(url, str) else ""
        shop, key, *_ = f"{path}/".split("/")
        address = shop, key.split("?")[0]
        if row["queue_name"] in ("t_discovery:items", "t_products:start_urls"):
            yield row | {"address": address if all(address) else None}


@pytest.mark.parametrize(("size", "drop_short"), [(3, False), (7, True)])
def test_requests_are_batched_in_queue_order(
    spark, tables, workspace, size, drop_short
):
    batches_df = queues.t_request_batch_job(
        spark, tables.dir, workspace.root, size, drop_short
    )
    messages = list(get_queued_product_keys(tables))
    expected = []
    for (queue_name,), rows in group_by(
        [m for m in messages if m["address"]], "queue_name"
    ).items():
        for start in range(0, len(rows) - (size - 1) * drop_short, size):
            shops, keys = map(
                list, zip(*(row["address"] for row in rows[start : start + size]))
            )
            ids = [row["message_id"] for row in rows[start : start + size]]
            batch_fields = {
                "message_ids": ids,
                "shop_domains": shops,
                "product_keys": keys,
            }
            expected.append(
                {"queue_name": queue_name, "batch_no": start // size, **batch_fields}
            )
    assert assert_same_rows(batches_df.drop("body"), expected)

    location = {"addressID": "0", "districtID": "2274", "postalCode": "", "latlon": ""}
    defaults = {"layoutID": "", "apiVersion": 1, "userLocation": location}
    query = build_layout_query()
    for batch in collect_rows(batches_df):
        assert json.loads(batch["body"]) == [
            {
                "operationName": "PDPGetLayoutQuery",
                "query": query,
                "variables": defaults | {"shopDomain": shop, "productKey": key},
            }
            for shop, key in zip(batch["shop_domains"], batch["product_keys"])
        ]
    quarantined_ids = collect_sorted_column(
        workspace.quarantine("product_messages").read(), "message_id"
    )
    assert quarantined_ids == [
        row["message_id"] for row in messages if not row["address"]
    ]


@pytest.mark.parametrize("workers", [3, 50])
def test_messages_are_evenly_partitioned_by_worker(spark, tables, out_dir, workers):
    assignments_df = queues.distribute_work(spark, tables.dir, out_dir, workers)
    assert_same_rows(
        assignments_df.drop("worker_no"),
        distinct(tables["queue_messages"], key="message_id"),
    )
    rows = collect_rows(assignments_df)
    for queue_rows in group_by(rows, "queue_name").values():
        counts = Counter(row["worker_no"] for row in queue_rows)
        sizes = [counts[worker] for worker in range(workers)]
        assert sum(sizes) == len(queue_rows) and max(sizes) - min(sizes) <= 1
    partition_dirs = {path.name for path in Path(out_dir).rglob("worker_no=*")}
    assert partition_dirs == {f"worker_no={row['worker_no']}" for row in rows}


def parse_selection_set(tokens):
    """Parse GraphQL tokens up to the closing brace, mapping each field to its sub-selection or None."""
    fields = {}
    while (token := next(tokens)) != "}":
        name = next(reversed(fields)) if token == "{" else token
        fields[name] = parse_selection_set(tokens) if token == "{" else None
    return fields


def apply_selection_set(value, fields):
    """Project a value onto the selected fields, as a GraphQL server would."""
    if isinstance(value, list):
        return [apply_selection_set(item, fields) for item in value]
    assert isinstance(value, dict) == bool(fields)
    return (
        {k: apply_selection_set(value[k], fields[k]) for k in fields if k in value}
        if fields
        else value
    )


def test_default_query_declares_variables_and_selects_all_product_fields(spark):
    pattern = r"query PDPGetLayoutQuery\((.*?)\) \{ pdpGetLayout\((.*?)\) \{(.*)\}"
    declarations, arguments, fields = re.fullmatch(
        pattern, build_layout_query()
    ).groups()
    variable_types = dict(re.findall(r"\$(\w+): (\w+)", declarations))
    string_variables = dict.fromkeys(["shopDomain", "productKey", "layoutID"], "String")
    assert variable_types == string_variables | {
        "apiVersion": "Float",
        "userLocation": "pdpUserLocation",
    }
    assert re.findall(r"(\w+): \$\1", arguments) == list(variable_types)
    layout = build.t_element("shop", "cup", [[1, 3]])["data"]["pdpGetLayout"]
    assert (
        apply_selection_set(layout, parse_selection_set(tokens := iter(fields.split())))
        == layout
    )
    assert list(tokens) == []


def test_products_missing_from_latest_run_are_queued_for_recheck(
    spark, make_tables, workspace
):
    observations = [
        (0, "s/a"),
        (1, "s/a?ad"),
        (0, "s/b"),
        (0, "s/c"),
        (0, "s/d"),
        (0, "s/e"),
        (2, "s/"),
    ]
    observations += [(3, "s/e/more")]
    rows = [
        build.product(n, f"https://t.example/{url}", run)
        for n, (run, url) in enumerate(observations)
    ]
    data_dir = make_tables(products=[*rows, build.product(99, "b/b", 4, "B")]).dir
    missing_rows = collect_rows(
        queues.product_recheck_job(spark, data_dir, workspace.root).orderBy(
            "product_key"
        )
    )
    assert {row["product_key"]: row["runs_missed"] for row in missing_rows} == dict(
        a=2, b=3, c=3, d=3
    )
    assert missing_rows[0]["last_run_ts"] == build.RUNS[1]
    requests = [json.loads(row["request"]) for row in missing_rows]
    assert [request["variables"]["productKey"] for request in requests] == list("abcd")
    batches = collect_rows(
        workspace.queue("t_products:recheck").read().orderBy("batch_no")
    )
    assert [json.loads(row["body"]) for row in batches] == [requests[:3], requests[3:]]
    assert collect_sorted_column(
        workspace.report("product_recheck").read(), "row_id"
    ) == [6]


def test_page_state_jobs_use_last_value_of_duplicate_json_key(
    spark, make_tables, settings
):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    page = build.t_page({"version": 3, **build.t_menu(["cups"], {"cups": None})})
    page = page.replace('"url"', '"url": "overwritten", "url"')
    data_dir = make_tables(category_pages=[build.capture(1, "T", "u", page)]).dir
    url = "https://t.example/p/cups"
    assert collect_sorted_column(
        page_states.page_state_entities(spark, data_dir), "url"
    ) == [url, None, None]
    assert collect_sorted_column(
        page_states.resolve_state_refs(spark, data_dir), "url"
    ) == [url]
    assert collect_sorted_column(
        categories.t_category_job(spark, data_dir), "category_slug"
    ) == ["cups"]
