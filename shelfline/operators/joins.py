"""Skew-resistant joins using broadcasting, salting and tiling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StructType,
    TimestampType,
)

from shelfline.session import task_count
from shelfline.sources.scratch import materialize_with_metrics
from shelfline.tuning import BROADCAST_BYTES, ROWS_PER_KEY, TILE_ROWS

# Limits the size of the broadcast list of salted keys. Keys beyond the limit are joined unsalted;
# each holds less than 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000
_SALTS_PER_TASK = 16


class Lookup:
    """The smaller side of a join, with statistics collected once to choose a join strategy.

    The table is broadcast if it fits the broadcast threshold. Otherwise the join shuffles, and hot
    keys are salted across several tasks. Hot keys are detected from ``load``, the column holding
    the number of large-side rows that each lookup row matches. Most lookups are aggregates of the
    large side and already have this count. Statistics are collected while checkpointing the table,
    or with a scan if it is already ``stored``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        load: str | None = None,
        stored: bool = False,
    ):
        self._keys = list(keys)
        self._load = lit(1) if load is None else load
        metrics = F.sum(estimate_row_bytes(table)).alias("size"), F.max(
            self._load
        ).alias("heaviest")
        if stored:
            self.table, stats = table, table.agg(*metrics).first()
        else:
            self.table, stats = materialize_with_metrics(table, *metrics)
        self._bytes, self._heaviest = (value or 0 for value in stats)

    @property
    def is_empty(self) -> bool:
        return self._bytes == 0

    @property
    def is_small(self) -> bool:
        return self._bytes <= BROADCAST_BYTES.of(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup on its keys. Supports inner, left, left_semi and left_anti."""
        if self.is_small:
            return df.join(broadcast(self.table), self._keys, how)
        rows_per_key = ROWS_PER_KEY.of(df.sparkSession)
        if self._heaviest <= rows_per_key:
            return df.join(self.table, self._keys, how)
        return self._salted_join(df, how, rows_per_key)

    def parse_matching(
        self,
        df: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        how: str = "left_semi",
    ) -> DataFrame:
        """Parse the rows whose keys are in the lookup, without shuffling unparsed rows.

        A small lookup filters during the scan, so unmatched rows are never parsed. A large lookup
        filters the output of ``parse``, which must include the join keys.
        """
        if self.is_small:
            return parse(self.join(df, how))
        return self.join(parse(df), how)

    def _salted_join(self, df: DataFrame, how: str, rows_per_key: int) -> DataFrame:
        keys = self._keys
        required_salts = ceil(F.sum(self._load) / rows_per_key)
        max_salts = lit(_SALTS_PER_TASK * task_count(df.sparkSession))
        hot_keys = broadcast(
            self.table.groupBy(*keys)
            .agg(least(required_salts, max_salts).alias("_salts"))
            .where("_salts > 1")
            .orderBy(desc("_salts"), *keys)
            .limit(_MAX_SALTED_KEYS)
        )
        num_salts = coalesce("_salts", lit(1))
        row_salt = pmod(xxhash64(*df.columns), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salted_df = df.join(hot_keys, keys, "left").withColumn("_salt", row_salt)
        replicated_lookup = self.table.join(hot_keys, keys, "left").withColumn(
            "_salt", all_salts
        )
        return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop(
            "_salt", "_salts"
        )


def build_key_lookup(
    df: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> Lookup:
    """Build a lookup of row counts for the keys of ``df`` that also appear in ``filter_df``."""
    keys = list(keys)
    return Lookup(
        df.groupBy(*keys).count().join(filter_df, keys, "left_semi"), keys, "count"
    )


def join_in_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join that distributes each hot key's pairs across tasks.

    A hot key's pairs are partitioned into a grid of tiles. Each input row is replicated along one
    grid row or column, so every pair is produced exactly once. The two sides must have no columns
    in common other than the join keys.
    """
    spark, keys = left.sparkSession, list(keys)
    tile_rows = TILE_ROWS.of(spark)
    hot_keys = Lookup(
        left.select(*keys, lit(True).alias("_is_left"))
        .unionByName(right.select(*keys, lit(False).alias("_is_left")))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(_is_left) AS _lefts"),
            F.expr("count_if(NOT _is_left) AS _rights"),
        )
        .where(f"double(_lefts) * _rights > {tile_rows * tile_rows}")
        .selectExpr(
            *keys,
            f"ceil(_lefts / {tile_rows}) AS _xs",
            f"ceil(_rights / {tile_rows}) AS _ys",
        ),
        keys,
    )

    def assign_tiles(side: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (hash_axis, replica_axis)
        )
        return hot_keys.join(side, "left").select(
            *side.columns,
            pmod(xxhash64(*side.columns), num_buckets).alias(hash_axis),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_axis),
        )

    if not hot_keys.is_empty:
        left, right, keys = (
            assign_tiles(left, "_x", "_y"),
            assign_tiles(right, "_y", "_x"),
            [*keys, "_x", "_y"],
        )
    left, right = (side.repartition(task_count(spark), *keys) for side in (left, right))
    return left.join(right.hint("merge"), keys).drop("_x", "_y")


def generate_pairs_per_key(
    df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return each unordered pair of rows per key, as the keys and ``lower`` and ``upper`` members.

    Single-row keys are dropped before the shuffle. A hot key's rows are hashed into buckets, and
    each bucket is paired with itself and every later bucket in a separate task.
    """
    spark, keys = df.sparkSession, list(keys)
    num_buckets = ceil(col("count") / TILE_ROWS.of(spark))
    tiles = (
        Lookup(df.groupBy(*keys).count().where("count > 1"), keys, "count")
        .join(df)
        .withColumn("own", pmod(xxhash64(member_col), num_buckets))
        .withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
        .withColumns({"x": least("own", "other"), "y": greatest("own", "other")})
        .repartition(task_count(spark), *keys, "x", "y")
        .groupBy(*keys, "x", "y")
        .agg(
            *[
                F.expr(f"collect_list(if(own = {axis}, {member_col}, NULL)) AS {axis}s")
                for axis in "xy"
            ]
        )
    )
    return (
        tiles.selectExpr("*", "posexplode(xs) AS (place, one)")
        .withColumn(
            "other", F.expr("explode(if(x = y, slice(ys, place + 2, size(ys)), ys))")
        )
        .selectExpr(
            *keys, "least(one, other) AS lower", "greatest(one, other) AS upper"
        )
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    sizes = [_bytes(f"`{field.name}`", field.dataType) for field in table.schema]
    return F.expr(" + ".join(["8L", *sizes]))


def _bytes(expr: str, data_type: DataType) -> str:
    """Build SQL estimating in-memory size: 8 bytes per value or nested value, plus string bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            ["8L", *(_bytes(f"{expr}.`{f.name}`", f.dataType) for f in data_type)]
        )
    if isinstance(data_type, ArrayType):
        total = f"aggregate({expr}, 0L, (sum, part) -> sum + {_bytes('part', data_type.elementType)})"
    elif isinstance(data_type, (NumericType, BooleanType, TimestampType)):
        return "8L"
    else:
        total = f"octet_length(string({expr}))"
    return f"8L + ifnull({total}, 0)"
