"""Replay stored data through a streaming job to backfill its state or test it."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from starsift.sources import files
from starsift.sources.scratch import scratch_folder
from starsift.sources.tables import CODEC

NUM_WAVES = 3


def drain(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def waves_by_time(rows: DataFrame, time_col: str, waves: int = NUM_WAVES) -> Column:
    """Return each row's zero-based wave number by approximate time quantile. Equal timestamps share a wave."""
    quantiles = [i / waves for i in range(1, waves)]
    (boundaries,) = rows.agg(
        percentile_approx(unix_micros(time_col), quantiles, 100)
    ).first()
    return sum(
        (
            (unix_micros(time_col) > boundary).cast("int")
            for boundary in boundaries or []
        ),
        lit(0),
    )


def replay(
    build_writer: Callable[..., DataStreamWriter],
    *tables: tuple[DataFrame, Column],
    session: SparkSession | None = None,
) -> None:
    """Replay each table's rows in wave order through ``build_writer``, which takes one stream per table.

    The query is stopped after each wave and restarted for the next, like a scheduled job. The streams
    are created in ``session``, which defaults to the tables' Spark session.
    """
    spark = tables[0][0].sparkSession
    scratch = scratch_folder(spark, "replay")
    try:
        streams, moves_by_wave = [], defaultdict(list)
        for index, (df, wave) in enumerate(tables):
            staging_dir, input_dir = (
                f"{scratch.path}/waiting-{index}",
                f"{scratch.path}/watched-{index}",
            )
            df.withColumn("wave", wave).write.partitionBy("wave").parquet(
                staging_dir, compression=CODEC
            )
            for name in files.list_children(spark, staging_dir):
                moves_by_wave[int(name.removeprefix("wave="))].append(
                    (f"{staging_dir}/{name}", f"{input_dir}/{name}")
                )
            files.create_folder(spark, input_dir)
            reader = (session or spark).readStream.schema(df.schema)
            streams.append(reader.parquet(input_dir, recursiveFileLookup=True))
        for wave in sorted(moves_by_wave):
            for source, target in moves_by_wave[wave]:
                files.move(spark, source, target)
            drain(build_writer(*streams))
    finally:
        scratch.discard()
