"""Session settings that tune how work is distributed. None of them affects results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer setting read from the Spark config, with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table, based on the measured size of its rows.
BROADCAST_BYTES = IntSetting("spark.shelfline.join.broadcastBytes", 32 << 20)
# Skew threshold: keys with more rows are salted in joins and split into chunks for running totals.
ROWS_PER_KEY = IntSetting("spark.shelfline.skew.rowsPerKey", 200_000)
# Rows per side of each tile in a many-to-many join.
TILE_ROWS = IntSetting("spark.shelfline.join.tileRows", 500)
# Names are compared pairwise only if they share a word that occurs in at most this many names.
RARE_WORD_NAMES = IntSetting("spark.shelfline.similarity.rareWordNames", 200)
# Maximum input bytes per micro-batch for each concurrent task.
BATCH_BYTES_PER_TASK = IntSetting("spark.shelfline.stream.batchBytesPerTask", 64 << 20)
# Maximum number of feed files validated and loaded together. Their paths go through the driver.
FILES_PER_LOAD = IntSetting("spark.shelfline.feeds.filesPerLoad", 10_000)
# A product table bucket up to this size is read by a single task, however small the others are.
HOT_BUCKET_BYTES = IntSetting("spark.shelfline.skew.hotBucketBytes", 256 << 20)
