"""Run small Spark jobs concurrently, since query planning dominates their runtime."""

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import get_all_jobs

# Exercise large-data code paths on small tables: no broadcast joins, and many partitions, salts and tiles.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.shelfline.join.broadcastBytes": "-1",
    "spark.shelfline.skew.rowsPerKey": "5",
    "spark.shelfline.join.tileRows": "3",
    "spark.shelfline.similarity.rareWordNames": "12",
}


@contextmanager
def jobs_ahead(
    request, spark: SparkSession, data_dir: str, settings: Mapping[str, str]
) -> Iterator[dict[str, Future]]:
    """Submit the jobs for selected tests that use the requesting fixture and yield futures by job name."""
    jobs = get_all_jobs()
    fixture_name = request.fixturename
    fixture_param = getattr(request, "param", None)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if fixture_name in item.fixturenames
    ]
    job_names = dict.fromkeys(
        params["name"]
        for params in test_params
        if params.get(fixture_name) == fixture_param
    )

    def run_job(name: str) -> DataFrame:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return jobs[name](session, data_dir).checkpoint()

    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {name: pool.submit(run_job, name) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)
