"""Requests: packing T's product queries into batches, and recognising repeats."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfline.functions.text import null_if_empty, remove
from shelfline.functions.urls import canonical_url
from shelfline.marketplaces import T
from shelfline.operators.ordering import number_rows
from shelfline.operators.t_products import FULL_LAYOUT_SCHEMA

# The name of T's product query, the variables that every such query carries, and all types.
T_OPERATION = "PDPGetLayoutQuery"
T_DEFAULT_VARIABLES = {
    "layoutID": "",
    "apiVersion": 1,
    "userLocation": {
        "addressID": "0",
        "districtID": "2274",
        "postalCode": "",
        "latlon": "",
    },
}
_T_VARIABLE_TYPES = {
    "shopDomain": "String",
    "productKey": "String",
    "layoutID": "String",
    "apiVersion": "Float",
    "userLocation": "pdpUserLocation",
}

REQUEST_DEDUP_KEY = ["stage", "http_method", "canonical_url", "body"]


def with_product_address(messages: DataFrame) -> DataFrame:
    """Add the ``shop_domain`` and ``product_key`` in each ``url``, and whether it has both."""
    pieces = split(remove("url", T.origin + "/"), "/")
    address = {
        "shop_domain": null_if_empty(get(pieces, 0)),
        "product_key": null_if_empty(substring_index(get(pieces, 1), "?", 1)),
    }
    usable = expr("shop_domain IS NOT NULL AND product_key IS NOT NULL")
    return messages.withColumns(address).withColumn("usable", usable)


def build_graphql_request(
    operation: str, query: str, variables: Mapping[str, Any]
) -> Column:
    """A GraphQL request as a struct. Variables may be constants, columns or further mappings."""
    return _as_struct(
        {"operationName": operation, "variables": variables, "query": query}
    )


def build_layout_query() -> str:
    """The GraphQL document that asks for just those fields of a product that the parser reads."""
    declared = ", ".join(f"${name}: {kind}" for name, kind in _T_VARIABLE_TYPES.items())
    passed = ", ".join(f"{name}: ${name}" for name in _T_VARIABLE_TYPES)
    fields = _build_selection_set(DataType.fromDDL(FULL_LAYOUT_SCHEMA))
    return f"query {T_OPERATION}({declared}) {{ pdpGetLayout({passed}){fields} }}"


def build_product_request(
    product: Column,
    query: str | None = None,
    variables: Mapping[str, Any] | None = None,
) -> Column:
    """The request for a struct's ``shop_domain`` and ``product_key``."""
    own = {"shopDomain": product["shop_domain"], "productKey": product["product_key"]}
    all_variables = {**T_DEFAULT_VARIABLES, **(variables or {}), **own}
    return build_graphql_request(
        T_OPERATION, query or build_layout_query(), all_variables
    )


def batch_product_requests(
    products: DataFrame,
    batch_size: int = T.details_per_request,
    drop_short_batch: bool = False,
    query: str | None = None,
    variables: Mapping[str, Any] | None = None,
    by: str = "queue_name",
    order: str = "message_id",
) -> DataFrame:
    """Pack the products of each value of ``by``, in ``order``, into request bodies.

    Only a group's last batch can be short. ``variables`` override the default ones.
    """
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one request: {batch_size}")

    def request(member: Column) -> Column:
        return build_product_request(member, query, variables)

    member = [order, "shop_domain", "product_key"]
    batches = (
        number_rows(products.select(by, *member), [by], [order])
        .groupBy(by, expr(f"pos div {batch_size} AS batch_no"))
        .agg(sort_array(collect_list(struct(*member))).alias("members"))
    )
    if drop_short_batch:
        batches = batches.where(size("members") == batch_size)
    return batches.select(
        by,
        "batch_no",
        *[col(f"members.{name}").alias(f"{name}s") for name in member],
        to_json(transform("members", request)).alias("body"),
    )


def with_request_dedup_key(request_log: DataFrame) -> DataFrame:
    """Each request's id, its ``REQUEST_IDENTITY``, and whether it is ``exempt`` from filtering."""
    return request_log.select(
        "request_id",
        "stage",
        "http_method",
        canonical_url("url").alias("canonical_url"),
        expr("coalesce(body, '') AS body"),
        expr("dont_filter IS TRUE AS exempt"),
    )


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """The first of each request, with its number of ``copies``, and all exempt requests.

    Bodies are shuffled as their SHA-256, and exempt requests are not shuffled at all.
    """
    requests = with_request_dedup_key(request_log).withColumn(
        "body", unhex(sha2("body", 256))
    )
    filtered = (
        requests.where("NOT exempt")
        .groupBy(*REQUEST_DEDUP_KEY, "exempt")
        .agg(F.min("request_id").alias("request_id"), count("*").alias("copies"))
    )
    exempt = requests.where("exempt").withColumn("copies", lit(1))
    return filtered.unionByName(exempt).select(
        "request_id", "stage", "http_method", "canonical_url", "exempt", "copies"
    )


def _build_selection_set(kind: DataType) -> str:
    """The selection set for a field of some type; nothing for a scalar."""
    if isinstance(kind, ArrayType):
        return _build_selection_set(kind.elementType)
    if not isinstance(kind, StructType):
        return ""
    return f" {{ {' '.join(field.name + _build_selection_set(field.dataType) for field in kind)} }}"


def _as_struct(value: Any) -> Column:
    if isinstance(value, Mapping):
        return struct(*[_as_struct(inner).alias(name) for name, inner in value.items()])
    return lit(value)
