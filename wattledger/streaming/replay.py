"""Replay a stored table as a stream to test a streaming job or rebuild its output tables."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

MAX_BATCH_BYTES = 64 * 1024**3


def replay(
    df: DataFrame, arrival_column: str, output_dir: str, num_chunks: int = 3
) -> Iterator[DataFrame]:
    """Write all of `df` to a new `output_dir`, one chunk at a time in `arrival_column` order.

    Yields a streaming DataFrame over the directory after each chunk. Running a job on each one
    with the same checkpoint simulates a scheduled stream: it processes the new files in bounded
    micro-batches, stops, and later resumes.
    """
    percentiles = [chunk_index / num_chunks for chunk_index in range(num_chunks)]
    quantiles = df.agg(
        percentile_approx(unix_micros(arrival_column), percentiles)
    ).first()[0]
    boundaries = [
        timestamp_micros(lit(micros)) for micros in (quantiles or [0] * num_chunks)[1:]
    ]
    # Rows with a null arrival time go in the first chunk.
    boundary_filters = [
        (col(arrival_column) >= boundary) & col(arrival_column).isNotNull()
        for boundary in boundaries
    ]
    reader = df.sparkSession.readStream.schema(df.schema)

    for at_or_after_start, at_or_after_end in pairwise(
        [lit(True), *boundary_filters, lit(False)]
    ):
        df.filter(at_or_after_start & ~at_or_after_end).write.parquet(
            output_dir, "append"
        )
        yield reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(output_dir)
