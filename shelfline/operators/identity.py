"""Entity resolution: assign stable IDs to goods across shops, marketplaces and runs.

A listing's *core* is its name with bracketed tags and its own option words removed, so all variants
of a product share a core. Prices are bucketed into log2 *bands*. Listings with the same core and
band form a *profile*. Two profiles match if

* they have the same model codes (words that mix letters and digits, excluding quantities),
* their bands are equal or adjacent, when both are known, and
* their cores are similar. A model code or a shared image lowers the similarity threshold.

Sellers often omit a code, so a group is also merged with otherwise matching profiles that have one
additional code, provided that those profiles' codes do not conflict with each other.

A number with a one-letter unit, such as 5600x or 5700g, may be a quantity or a code. Like codes,
these *ambiguous* words prevent a match when listings disagree on them. However, they do not count
as evidence for a match, and a listing may omit all of them.

Each connected component of profiles gets one goods ID, derived from its canonical listing
(``founder_url``): the previous canonical listing if there is one, otherwise the earliest seen. This
keeps IDs stable as new listings and runs are added.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
)

from shelfline.functions.text import normalize_label, strip_bracketed_tags, words
from shelfline.operators.components import with_connected_components
from shelfline.operators.joins import Lookup
from shelfline.operators.records import observations
from shelfline.operators.similarity import (
    SET_COLUMNS,
    find_similar_pairs,
    build_word_sets,
)
from shelfline.sources.scratch import materialize

IDENTITY_SCHEMA = (
    "url string, marketplace string, goods_id string, variant_id string, founder_url string, "
    "listings bigint"
)
SUCCESSOR_SCHEMA = "retired_id string, founder_url string, goods_id string"

# Minimum similarity between two cores, by the type of evidence their profiles share.
_SIMILARITY_THRESHOLDS = {
    "name": Fraction(3, 4),
    "code": Fraction(1, 2),
    "image": Fraction(2, 5),
}
# Unit suffixes that identify a quantity. One-letter units are ambiguous: they may end a model code.
_UNITS = "mg gr gram kg oz lb ml cl ltr mm cm inch mb gb tb mah watt hz pc pcs pack"
_AMBIGUOUS_QUANTITY_PATTERN = "^[0-9]+[glmvwx]$"
_QUANTITY_PATTERN = rf"^\d+(x\d+)*({'|'.join(_UNITS.split())}|[glmvwx])?$"
_SIMILAR_PRICE_SQL = "coalesce(abs(left.band - right.band), 0) <= 1"
_SINGLE_CODE_SET_SQL = "min(right.code_range[0]) = max(right.code_range[1])"


def resolve_goods_identities(
    products: DataFrame, previous_identities: DataFrame
) -> DataFrame:
    """Assign goods and variant IDs, returning one row per URL with ``IDENTITY_SCHEMA``.

    ``previous_identities`` is the previous result, or an empty DataFrame. Listings of the same goods
    share a ``variant_id`` if they have the same options and quantities.
    """
    listings = materialize(_summarize_listings(products))
    profiles = materialize(
        listings.where("size(core) > 0")
        .select("profile", "core", "band")
        .distinct()
        .withColumn("codes", F.filter("core", _may_be_code))
    )
    edges = _match_profiles(profiles, listings)
    canonical_urls = previous_identities.where("url = founder_url").select(
        "url", lit(True).alias("has_id")
    )
    members = materialize(
        with_connected_components(
            listings.drop("core", "image_urls"), "profile", edges, "goods"
        ).join(canonical_urls, "url", "left")
    )
    goods = members.groupBy("goods").agg(
        expr("min(struct(has_id IS NULL, first_seen, url)).url AS founder_url"),
        count("*").alias("listings"),
    )
    return (
        Lookup(goods, ["goods"], "listings")
        .join(members)
        .select(
            "url",
            "marketplace",
            _digest("founder_url").alias("goods_id"),
            _digest("founder_url", "variant", "quantities").alias("variant_id"),
            "founder_url",
            "listings",
        )
    )


def resolve_successor_ids(
    retired_ids: DataFrame,
    previous_identities: DataFrame,
    current_identities: DataFrame,
) -> DataFrame:
    """Map every ID retired by a merge to its current ``goods_id``.

    ``retired_ids`` is the previous result of this function, and ``previous_identities`` is the
    previous result of :func:`resolve_goods_identities`. IDs are resolved through their canonical
    listing, so a single lookup always yields a current ID.
    """
    previous_ids = previous_identities.where("url = founder_url").selectExpr(
        "goods_id AS retired_id", "founder_url"
    )
    return (
        previous_ids.unionByName(retired_ids.drop("goods_id"))
        .distinct()
        .join(
            current_identities.selectExpr("url AS founder_url", "goods_id"),
            "founder_url",
        )
        .where("retired_id != goods_id")
    )


def _mixes_letters_and_digits(word: Column) -> Column:
    return word.rlike(r"\p{L}\p{N}|\p{N}\p{L}")


def _is_quantity(word: Column) -> Column:
    return _mixes_letters_and_digits(word) & word.rlike(_QUANTITY_PATTERN)


def _may_be_code(word: Column) -> Column:
    return (_mixes_letters_and_digits(word) & ~_is_quantity(word)) | word.rlike(
        _AMBIGUOUS_QUANTITY_PATTERN
    )


def _digest(*columns: Column | str) -> Column:
    return substring(sha2(to_json(struct(*columns)), 256), 1, 32)


def _summarize_listings(products: DataFrame) -> DataFrame:
    """Build matching features for each URL from its latest non-null attributes and median price."""
    attribute_cols = ["marketplace", "name", "options", "image_urls"]
    latest = (
        observations(products, *attribute_cols, "price")
        .groupBy("url")
        .agg(
            *[
                expr(f"max_by({c}, run_ts) FILTER (WHERE {c} IS NOT NULL) {c}")
                for c in attribute_cols
            ],
            F.min("run_ts").alias("first_seen"),
            expr("median(price) FILTER (WHERE price > 0) AS price"),
        )
    )
    name_words = words(strip_bracketed_tags(coalesce("name", lit(""))))
    core_words = array_except(name_words, words(concat_ws(" ", "options.value")))
    normalized_options = transform(
        "options",
        lambda option: array(
            normalize_label(option["key"]), normalize_label(option["value"])
        ),
    )
    # Fall back to the URL so that a listing without a usable name gets its own profile.
    fallback_key = expr("if(size(core) = 0, url, NULL) AS alone")
    return latest.select(
        "url",
        "marketplace",
        "first_seen",
        "image_urls",
        expr("floor(log2(price)) AS band"),
        sort_array(core_words).alias("core"),
        nullif(sort_array(F.filter(core_words, _is_quantity)), array()).alias(
            "quantities"
        ),
        coalesce(sort_array(array_distinct(normalized_options)), array()).alias(
            "variant"
        ),
    ).withColumn("profile", _digest("core", "band", fallback_key))


def _match_profiles(profiles: DataFrame, listings: DataFrame) -> DataFrame:
    """Return edges between matching profiles. Identical word sets share a ``kind`` and are matched once."""
    word_sets = materialize(_build_tagged_word_sets(profiles, listings))
    word_sets = word_sets.withColumn(
        "kind", struct(*SET_COLUMNS, "band", "evidence", "is_whole")
    )
    distinct_sets = materialize(
        word_sets.groupBy("kind").agg(
            F.min("profile").alias("first"),
            count("*").alias("copies"),
            array(F.min("codes"), F.max("codes")).alias("code_range"),
        )
    ).select("kind.*", "*")

    def find_pairs_by_evidence(evidence: str) -> DataFrame:
        candidates = distinct_sets.where(col("evidence") == evidence)
        return find_similar_pairs(
            candidates.where("is_whole"), candidates, _SIMILARITY_THRESHOLDS[evidence]
        )

    def build_edges(pairs: DataFrame) -> DataFrame:
        """Connect the representative profiles of matched sets to each other and to their members."""
        matched_sets = pairs.selectExpr("inline(array(`left`, `right`))").select(
            "kind", "copies", "first"
        )
        members = Lookup(matched_sets.distinct(), ["kind"], "copies").join(word_sets)
        return members.select("first", "profile").union(
            pairs.select("left.first", "right.first")
        )

    pairs = materialize(
        reduce(
            DataFrame.union, map(find_pairs_by_evidence, _SIMILARITY_THRESHOLDS)
        ).where(_SIMILAR_PRICE_SQL)
    )
    same_code_edges = build_edges(pairs.where("right.is_whole"))
    partial_code_pairs = pairs.where("NOT right.is_whole").withColumn(
        "profile", col("left.first")
    )
    if partial_code_pairs.isEmpty():
        return same_code_edges
    partial_code_pairs = materialize(
        with_connected_components(
            partial_code_pairs, "profile", same_code_edges, "family"
        )
    )
    consistent_families = (
        partial_code_pairs.groupBy("family")
        .agg(count("*").alias("load"), expr(f"{_SINGLE_CODE_SET_SQL} AS agreed"))
        .where("agreed")
    )
    return same_code_edges.union(
        build_edges(
            Lookup(consistent_families, ["family"], "load").join(partial_code_pairs)
        )
    )


def _build_tagged_word_sets(profiles: DataFrame, listings: DataFrame) -> DataFrame:
    """Apply :func:`build_word_sets` to each profile's core, producing one set per blocking key.

    Words are prefixed with a blocking key (``mark``) built from an optional image and either all
    codes (``is_whole``) or a subset that omits one code, the ambiguous codes, or both. Only sets with
    the same key are compared, so a placeholder image or a common name generates no candidate pairs
    between profiles with conflicting codes.
    """
    images = "explode(array_append(filter(ifnull(image_urls, array()), url -> url != ''), NULL))"
    unambiguous_codes = (
        f"filter(codes, code -> code NOT RLIKE '{_AMBIGUOUS_QUANTITY_PATTERN}')"
    )
    leave_one_out = "transform(own, code -> array_remove(own, code))"
    code_subsets = f"transform(array(codes, {unambiguous_codes}), own -> array_append({leave_one_out}, own))"
    evidence = f"if(image IS NOT NULL, 'image', if(arrays_overlap(shown, {unambiguous_codes}), 'code', 'name'))"
    word_rows = materialize(
        listings.selectExpr("profile", f"{images} AS image")
        .distinct()
        .join(profiles, "profile")
        .withColumn("shown", explode(array_distinct(flatten(expr(code_subsets)))))
        .withColumn("mark", _digest("shown", "image"))
    ).selectExpr(
        "profile",
        "band",
        "mark",
        "array_join(codes, ' ') AS codes",
        "size(shown) = size(codes) AS is_whole",
        f"{evidence} AS evidence",
        "size(core) AS size",
        "explode(transform(core, word -> mark || word)) AS word",
    )
    vocabulary = (
        word_rows.groupBy("word")
        .agg(count("*").alias("frequency"), bool_or("is_whole").alias("is_sought"))
        .where("frequency > 1 AND is_sought")
    )
    return build_word_sets(word_rows, vocabulary.drop("is_sought"))
