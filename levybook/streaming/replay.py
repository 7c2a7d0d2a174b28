"""Replay a stored table through a streaming job to backfill the job's state."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook import files
from levybook.runtime import collect_distinct_dates
from levybook.sources.tables import read_table, table_path
from levybook.streaming.base import StreamJob


def _list_deliveries(job: StreamJob, directory: str) -> list[str]:
    return [
        name
        for name in files.list_names(job.spark, directory)
        if name.startswith("delivery=")
    ]


def _partition_by_arrival(
    job: StreamJob, source_df: DataFrame, num_deliveries: int, output_dir: str
) -> None:
    """Write the rows unchanged, partitioned by arrival date range. ``output_dir`` appears only once complete."""
    arrival_date = F.col("received_at").cast("date")
    days = sorted(collect_distinct_dates(source_df.select(arrival_date), "received_at"))
    split_dates = [
        days[len(days) * i // num_deliveries] for i in range(1, num_deliveries) if days
    ]
    delivery_index = sum(
        ((arrival_date >= F.lit(day)).cast("int") for day in split_dates), F.lit(0)
    )

    staging_dir = f"{output_dir}-{uuid.uuid4().hex}"
    if days:
        source_df.withColumn("delivery", delivery_index).write.partitionBy(
            "delivery"
        ).parquet(staging_dir)
    else:
        # Write an empty delivery so the job still creates its tables.
        source_df.write.parquet(f"{staging_dir}/delivery=0")
    files.move(job.spark, staging_dir, output_dir)


def replay(job: StreamJob, data_dir: str, num_deliveries: int = 3) -> DataFrame:
    """Stream the job's source table from ``data_dir`` in several deliveries and return the job's result.

    The job runs multiple times, as it would under a scheduler: each run resumes from the checkpoint,
    processes new data and stops. Replaying into the same output again only processes the remaining data.
    A multi-file table is streamed in place. A single-file table must be split into deliveries first.
    """
    source_df = read_table(job.spark, data_dir, job.source)
    source_path = table_path(data_dir, job.source)
    input_files = sorted(map(unquote, source_df.inputFiles()))
    if len(input_files) > 1:
        job.start(
            source_path,
            available_now=True,
            file_pattern=input_files[0].rpartition("/")[2],
        ).awaitTermination()
        batch_bytes = files.get_total_size(job.spark, source_path) // num_deliveries
        job.start(
            source_path, available_now=True, batch_bytes=batch_bytes
        ).awaitTermination()
        return job.result()

    pending_dir = f"{job.out}/replay/waiting"
    delivered_dir = f"{job.out}/replay/delivered"
    if not files.exists(job.spark, pending_dir):
        _partition_by_arrival(job, source_df, num_deliveries, pending_dir)
    files.make_directory(job.spark, delivered_dir)
    if _list_deliveries(job, delivered_dir):
        job.work_off(delivered_dir)
    for name in _list_deliveries(job, pending_dir):
        files.move(job.spark, f"{pending_dir}/{name}", f"{delivered_dir}/{name}")
        job.work_off(delivered_dir)
    return job.result()
