"""Profile the field paths and JSON types in raw responses, including fields no parser reads.

Each document is traversed breadth-first within its row, so nesting depth adds no shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    posexplode,
    sort_array,
    transform,
)

from shelfline.functions.evaluation import with_columns_no_pushdown
from shelfline.functions.json_text import parse_json_array
from shelfline.functions.status import is_ok
from shelfline.operators.dedupe import deduplicate_captures
from shelfline.operators.joins import Lookup
from shelfline.operators.runs import with_adjacent_runs

_RUN_KEY = ["marketplace", "run_ts"]
_SHAPE_KEY = ["field_path", "json_type"]

_CHILDREN_SQL = """coalesce(
    transform(map_entries(node.fields), f -> struct(node.path || '.' || f.key AS path, f.value)),
    transform(node.items, item -> struct(node.path || '[]' AS path, item AS value))
)"""
_PARSE_NODE_SQL = """struct(
    child.path,
    child.value,
    try_variant_get(child.value, '$', 'map<string, variant>') AS fields,
    try_variant_get(child.value, '$', 'array<variant>') AS items
)"""
_DESCRIBE_NODE_SQL = """struct(node.path AS field_path, CASE
    WHEN node.fields IS NOT NULL THEN 'object'
    WHEN node.items IS NOT NULL THEN 'array'
    WHEN node.value IS NULL OR is_variant_null(node.value) THEN 'null'
    ELSE decode(schema_of_variant(node.value), 'STRING', 'string', 'BOOLEAN', 'boolean', 'number')
END AS json_type)"""
_NEXT_LEVEL_SQL = f"""struct(
    transform(
        flatten(array_compact(transform(walk.level, node -> {_CHILDREN_SQL}))), child -> {_PARSE_NODE_SQL}
    ) AS level,
    concat(walk.shapes, transform(walk.level, node -> {_DESCRIBE_NODE_SQL})) AS shapes
)"""
# The parser rejects nesting deeper than 1,000 levels, so 32 x 32 iterations reach every value.
_SHAPES_SQL = f"""aggregate(
    sequence(1, 32),
    struct(
        transform(array(struct('$' AS path, document AS value)), child -> {_PARSE_NODE_SQL}) AS level,
        CAST(array() AS array<struct<field_path: string, json_type: string>>) AS shapes
    ),
    (walked, stretch) -> if(size(walked.level) = 0, walked, aggregate(
        sequence(1, 32), walked, (walk, _) -> if(size(walk.level) = 0, walk, {_NEXT_LEVEL_SQL})
    ))
).shapes"""


def count_shapes(detail_responses: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each path and type per run, and the ``documents`` containing it.

    Documents are the top-level objects in successful responses. Each counts once under ``$``.
    """
    elements = posexplode(parse_json_array(col("body"), "variant")).alias(
        "pos", "document"
    )
    documents = (
        detail_responses.where(is_ok())
        .select(*_RUN_KEY, "capture_id", elements)
        .where("try_variant_get(document, '$', 'map<string, variant>') IS NOT NULL")
    )
    document_shapes = with_columns_no_pushdown(
        documents, shapes=sort_array(expr(_SHAPES_SQL))
    ).drop("document")

    def flag_first_occurrence(shape: Column, index: Column) -> Column:
        return shape.withField("is_first", ~shape.eqNullSafe(get("shapes", index - 1)))

    return (
        deduplicate_captures(document_shapes, "pos")
        .select(*_RUN_KEY, inline(transform("shapes", flag_first_occurrence)))
        .groupBy(*_RUN_KEY, *_SHAPE_KEY)
        .agg(count("*").alias("occurrences"), count_if("is_first").alias("documents"))
    )


def detect_schema_drift(counts: DataFrame) -> DataFrame:
    """Compare each run's :func:`count_shapes` output with the previous run's.

    Adds ``share`` and ``change``, plus rows for shapes that disappeared since the previous run.
    """
    counts = with_adjacent_runs(counts)
    run_totals = counts.where("field_path = '$'").selectExpr(
        *_RUN_KEY, "previous_run_ts", "documents total"
    )
    current_and_next_sql = """stack(2, run_ts, occurrences, documents, false, next_run_ts, 0L, 0L, true)
        AS (run_ts, occurrences, documents, was_there)"""
    compared = (
        counts.where("field_path != '$'")
        .selectExpr("marketplace", *_SHAPE_KEY, current_and_next_sql)
        .groupBy(*_RUN_KEY, *_SHAPE_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("occurrences", "documents", "was_there")
            ]
        )
    )
    change_sql = """CASE WHEN previous_run_ts IS NULL THEN 'first'
                     WHEN occurrences = 0 THEN 'gone'
                     WHEN was_there THEN 'kept'
                     ELSE 'new' END AS change"""
    return (
        Lookup(run_totals, _RUN_KEY)
        .join(compared)
        .withColumn("share", col("documents") / col("total"))
        .selectExpr(
            *_RUN_KEY, *_SHAPE_KEY, "occurrences", "documents", "share", change_sql
        )
    )
