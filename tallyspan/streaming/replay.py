"""Backfill a streaming job from a stored table."""

import math
import uuid
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyspan.settings import configured, require_at_least
from tallyspan.streaming.job import StreamingJob, read_parquet_stream
from tallyspan.workspace import find_paths, move, generate_unique_path

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def replay(
    source_df: DataFrame,
    job: StreamingJob,
    transform: Callable[[DataFrame], DataFrame] = lambda stream: stream,
    batches: int = 3,
    batches_per_run: int = 2,
) -> DataFrame:
    """Replay ``source_df`` into the job's input directory in batches and return the job's result.

    The job stops after every ``batches_per_run`` batches and restarts from its checkpoint, as a
    scheduled job would. ``transform`` converts the source rows into the job's input.
    """
    require_at_least(1, batches=batches, batches_per_run=batches_per_run)
    spark = source_df.sparkSession
    staging_dir = generate_unique_path(spark, "delivery")
    input_dir = f"{job.folder}/inbox"
    batched_df = source_df.withColumn("_batch", monotonically_increasing_id() % batches)
    batched_df.write.partitionBy("_batch").parquet(staging_dir)

    files_per_batch = math.ceil(
        len(find_paths(spark, staging_dir, "*/*.parquet")) / batches
    )
    # Cap the partition count: streaming shuffles are not coalesced, and each state partition
    # writes files in every micro-batch.
    max_partitions = max(files_per_batch, spark.sparkContext.defaultParallelism)
    shuffle_conf = {
        _SHUFFLE_PARTITIONS: min(
            max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS))
        )
    }
    for batch_dirs in batched(
        find_paths(spark, staging_dir, "_batch=*"), batches_per_run
    ):
        for batch_dir in batch_dirs:
            move(spark, batch_dir, f"{input_dir}/{uuid.uuid4().hex}")
        with configured(spark, shuffle_conf):
            job.catch_up(
                transform(
                    read_parquet_stream(
                        spark, input_dir, source_df.schema, files_per_batch
                    )
                )
            )
    return job.result()
