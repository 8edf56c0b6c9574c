"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

import json
import random
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, map_keys, sha2

from shelfline.functions import json_text, markup, measures, text, urls
from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.operators.page_state import build_entry_schema, parse_page_state
from tests.brute_force.common import load
from tests.support.compare import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases):
        input_df = spark.createDataFrame(pa.table({"given": list(cases)}))
        results = collect_rows(
            input_df.select("given", column_fn(F.col("given")).alias("result"))
        )
        assert {row["given"]: row["result"] for row in results} == cases

    return assert_cases


def test_parse_json_object_requires_exactly_one_valid_object(check):
    valid = {' {"a": 1, "z": [2]}\n': {"a": 1, "b": None}, "{}": {"a": None, "b": None}}
    invalid = [
        None,
        "",
        "null",
        "7",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{},{}",
    ]
    invalid += [
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"z": tru, "a": 1}',
        '{"z": "\n"}',
    ]
    schema = "struct<a: bigint, b: array<struct<c: int>>>"
    check(
        lambda col: json_text.parse_json_object(col, schema),
        valid | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("lenient", [True, False])
def test_fuzzed_json_validity_matches_python_parser(check, lenient):
    rng = random.Random(1)
    line = json.dumps({"url": "a]}", "x": [{"y": [1, {}]}, None], "z": {}})
    fragments = [
        "",
        "]",
        "}",
        "}}",
        '],"x":[',
        ',"x":',
        '},"x":{"y":',
        '],"_complete":true} ',
    ]
    offsets = [0, len(line)] * 20 + list(range(len(line)))
    fuzzed_lines = {
        line[: rng.choice(offsets)]
        + rng.choice(fragments)
        + line[rng.choice(offsets) :]
        for _ in range(3000)
    } | {'{"url":"a"}],"x":[1', '{"url":"a"}],"_complete":true} junk'}
    check(
        lambda col: json_text.parse_json_object(
            col, "struct<url: string>", lenient
        ).isNotNull(),
        {
            fuzzed_line: isinstance(load(fuzzed_line), dict)
            for fuzzed_line in fuzzed_lines
        },
    )


def test_type_mismatch_preserves_other_values_in_lenient_mode(check):
    schema = "struct<b: array<struct<c: int>>, a: bigint>"
    cases = {
        '{"b": [1, {"c": 2}], "a": 3}': {"b": [None, {"c": 2}], "a": 3},
        '{"a": "many", "b": []}': {"b": [], "a": None},
    }
    check(lambda col: json_text.parse_json_object(col, schema), cases)
    check(
        lambda col: json_text.parse_json_object(col, schema, lenient=False),
        dict.fromkeys(cases),
    )


def test_parse_json_array_wraps_single_object(check):
    cases = {'{"a": 1}': [{"a": 1}], '\n[null, {"a": 2}]': [None, {"a": 2}], "[]": []}
    cases |= dict.fromkeys(["null", "5", "[1", "[] []", None])
    check(lambda col: json_text.parse_json_array(col, "struct<a: int>"), cases)


def test_quote_numbers_quotes_only_target_field_values(check):
    unchanged = ['{"a": "\\"w\\": 5,"}', '{"w": 05}', '{"aw": 5}']
    cases = {
        '{"w" : 2.50}': '{"w":"2.50"}',
        '{"w":-1E+3 ,"x":1}': '{"w":"-1E+3" ,"x":1}',
    }
    check(
        lambda col: json_text.quote_numbers(col, "w"), cases | {t: t for t in unchanged}
    )


def test_page_state_ends_at_first_terminator_after_marker(check):
    cases = {
        'a={{}};window.__cache={"z":{},\n"a":{}};b={{}};': ["z", "a"],
        'window.__cache={"z":1,"a":{"url":[]}};': ["z", "a"],
        'window.__cache={"a":{"url":"}};"}};': None,
        'window.__cache={"a":{"url":"cut"': None,
        '{"a":{}};': None,
    }
    check(lambda col: map_keys(parse_page_state(col, build_entry_schema())), cases)


def test_resolve_url_matches_urljoin(check):
    base_url = "http://a/b/c/d;p?q"
    links = "g ./g g/ /g //g ?y g?y #s g?y#s . ./ .. ../g ../.. ../../../g /./g /../g g. ..g"
    links += " ./../g g/./h g/../h g?y/../x https://o/p mailto:x"
    cases = {link: urljoin(base_url, link) for link in ["", *links.split()]}
    check(lambda col: urls.resolve_url(lit(base_url), col), cases)


def test_extract_query_parameter_matches_exact_name(check):
    cases = {
        "u?p=1&p=2": "1",
        "u?xp=1&&p=a b": "a b",
        "u?p=&x=1": "",
        "u?x=1#&p=1": None,
    }
    check(lambda col: urls.extract_query_parameter(col, "p"), cases | {"u&p=1": None})


def test_canonical_url_sorts_query_parameters_and_drops_fragment(check):
    cases = {
        "u?b=1&&a=&B=%41#f?x": "u?B=%41&a=&b=1",
        "u?": "u",
        "u?&": "u",
        "u#a?b=1": "u",
    }
    check(urls.canonical_url, cases)


def test_extracted_element_ends_at_matching_closing_tag(check):
    cases = {
        '<div class="m"><div>a</div>b</div>c': ['<div class="m"><div>a</div>b'],
        "<p class='x m'>a</p>b<ul class=m>cut": ["<p class='x m'>a", "<ul class=m>cut"],
        '<p class="m-x">a</p><p title="class=m ">b</p>': [],
    }
    check(lambda col: markup.extract_elements_by_class(col, "m"), cases)


def test_parses_price_strings(check):
    invalid_cases = dict.fromkeys([None, "", "Rp", "Rp1,5 m", "9" * 20])
    check(
        measures.price_from_text,
        {"Rp12.999.000": 12_999_000, "500": 500} | invalid_cases,
    )


def test_weight_in_grams_converts_only_kilograms(check):
    cases = {"2 KILOGRAM": 2000.0, " 2.5  kilogram ": 2.5, "250.0": 250.0, "3 ": 3.0}
    check(
        measures.weight_in_grams,
        cases | dict.fromkeys([" GRAM", "1.", "-1", "1 2 g", "1\n"]),
    )


def test_ascii_words_excludes_non_ascii_letters(check):
    check(
        text.ascii_words,
        {"Cup-cup X1 \u212a İz": ["cup", "x1", "z"], "!": [], None: None},
    )


def test_filter_does_not_reevaluate_computed_column(spark):
    df = with_columns_no_pushdown(
        spark.range(3), digest=sha2(F.col("id").cast("string"), 256)
    )
    plan = (
        df.where("digest > 'a' AND digest < 'c'")._jdf.queryExecution().optimizedPlan()
    )
    assert plan.toString().count("sha2") == 1
