"""Extract page state entries and links from T's category and listing pages into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from shelfline.operators import page_state
from shelfline.session import run_together
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_captures, read_for_parsing
from shelfline.sources.workspace import Workspace


class DanglingLinksError(ValueError):
    """Raised when links reference entries that are missing from their page's state."""


def page_state_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per state entry of each T page and return the table.

    Successful captures with no parseable state are quarantined with their response bodies.
    """
    workspace = Workspace(spark, out_dir)
    captures = read_captures(
        spark, data_dir, "category", "listing", reader=read_for_parsing
    )
    pages = materialize(page_state.extract_page_entries(captures))
    entries_table = workspace.table("state_entries")
    unparseable_pages = pages.where("entries IS NULL").drop("entries")
    run_together(
        spark,
        lambda: entries_table.replace(page_state.state_entries(pages)),
        lambda: workspace.quarantine("page_states").replace(unparseable_pages),
    )
    return entries_table.read()


def resolve_state_refs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Resolve every link in each T page's state to the entry it references.

    The ``state_links`` report counts dangling links. With ``strict``, any dangling link raises
    :class:`DanglingLinksError`.
    """
    captures = read_captures(
        spark, data_dir, "category", "listing", reader=read_for_parsing
    )
    links = materialize(page_state.resolve_links(captures))
    counts = links.groupBy("stage").agg(
        count("*").alias("links"), count_if("dangling").alias("dangling")
    )
    Workspace(spark, out_dir).report("state_links").replace(counts)
    if strict and (dangling_count := links.where("dangling").count()):
        raise DanglingLinksError(f"{dangling_count} links name no entry of their page")
    return links
