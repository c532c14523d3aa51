"""Streaming jobs for sensor readings. Results are independent of arrival order, batch boundaries and restarts."""

import math
from bisect import bisect_left
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnbook.functions.clock import DAY, MINUTE, period_index, to_seconds
from kilnbook.functions.temperature import is_anomaly, is_finite, is_normal
from kilnbook.operators.keyed import latest_per_key
from kilnbook.operators.readings import (
    add_fahrenheit,
    has_long_sensor_id,
    filter_normal_readings,
    filter_timestamped_readings,
)
from kilnbook.operators.tuning import repartition_small_input
from kilnbook.session import checkpointed
from kilnbook.sources.deliveries import (
    good_writes,
    normal_elements,
    parse_json_writes,
    rejected_writes,
)
from kilnbook.sources.folder_table import (
    RUN_DATE_PARTITIONING,
    FileTable,
    partition_by_day,
    needs_repartition,
)
from kilnbook.streaming.change_log import ChangeLog, View
from kilnbook.streaming.runner import MicroBatch, output_table, run_stream

_FILE_METADATA_COLUMNS = ("file_id", "file_path", "ds")
_MAX_BURST_DAYS_KEY = "longest burst in days"


def load_new_files(writes: DataFrame, folder: str, every: str | None = None) -> View:
    """Ingest JSON writes incrementally and return a view of the normal readings in each path's latest valid write.

    Rows from valid writes are appended to ``readings`` with their ``file_id``. Those writes, including empty
    ones, are then registered in ``files``, where the highest id per path is the current version. A batch
    therefore reads neither table, and a rewritten file only costs appending its own rows.
    Malformed writes go to ``rejected``, and readings with overlong sensor ids go to ``quarantine``.
    Compacting the view rewrites the affected run date partitions to drop superseded writes.
    """
    payloads = writes.select(*_FILE_METADATA_COLUMNS, "body")
    parsed = parse_json_writes(payloads)
    readings = output_table(
        _to_reading_rows(parsed), f"{folder}/readings", RUN_DATE_PARTITIONING
    )
    files = output_table(payloads.drop("body"), f"{folder}/files")
    rejected = output_table(rejected_writes(parsed), f"{folder}/rejected")
    quarantine = output_table(
        normal_elements(parsed, *_FILE_METADATA_COLUMNS), f"{folder}/quarantine"
    )

    def process_batch(batch: MicroBatch) -> None:
        parsed_batch = checkpointed(
            parse_json_writes(repartition_small_input(batch.rows))
        )
        valid_writes = good_writes(parsed_batch)
        batch.set_aside(rejected, rejected_writes(parsed_batch))
        batch.set_aside(
            quarantine,
            normal_elements(valid_writes, *_FILE_METADATA_COLUMNS).filter(
                has_long_sensor_id()
            ),
        )
        batch.append_to(
            readings,
            _to_reading_rows(
                latest_per_key(valid_writes, ["file_path"], ["file_id"])
            ).hint("rebalance", "ds"),
        )
        batch.set_aside(files, valid_writes)

    def read_current() -> DataFrame:
        latest = (
            files.read().groupBy("file_path").agg(F.max("file_id").alias("file_id"))
        )
        return (
            readings.read()
            .join(latest, ["file_id", "file_path"], "left_semi")
            .drop("file_id")
        )

    def compact() -> None:
        latest = latest_per_key(files.read(), ["file_path"], ["file_id"])
        superseded = files.read().join(latest, ["file_id", "file_path"], "left_anti")
        if days := readings.partitions_of(superseded):
            # Keep rows from unregistered writes: on retry, an interrupted batch registers them without appending again.
            readings.replace_partitions(
                readings.read(days).join(
                    superseded, ["file_id", "file_path"], "left_anti"
                ),
                days,
            )
            files.replace(latest, gather=True)

    run_stream(payloads, process_batch, f"{folder}/checkpoint", every)
    return View(read_current, compact)


def _to_reading_rows(writes: DataFrame) -> DataFrame:
    valid_readings = add_fahrenheit(
        normal_elements(writes, *_FILE_METADATA_COLUMNS).filter(~has_long_sensor_id())
    )
    celsius = F.col("temperature").cast("float")
    fahrenheit = F.col("temperature_f").cast("float")
    return valid_readings.select(
        *_FILE_METADATA_COLUMNS,
        "sensor_id",
        "reading_time",
        celsius.alias("temperature_c"),
        fahrenheit,
    )


def deduplicate_readings(
    raw: DataFrame,
    folder: str,
    max_days_ahead: int = 1,
    max_days_late: int = 2,
    every: str | None = None,
) -> FileTable:
    """Append deduplicated normal readings to ``readings``, routing those too far from their run date to ``set_aside``.

    The output table serves as the deduplication state. A run's on-time readings span only a few days,
    and only those partitions are read, so the work per batch does not grow with the history.
    Unlike watermark-based deduplication, this loses no data when an old run date is redelivered.
    """
    normal_readings = filter_normal_readings(filter_timestamped_readings(raw))
    dedup_keys = ["sensor_id", "reading_time", "temperature"]
    readings = output_table(
        add_fahrenheit(normal_readings.select(*dedup_keys)),
        f"{folder}/readings",
        partition_by_day("reading_time"),
    )
    quarantine = output_table(normal_readings, f"{folder}/set_aside")
    is_on_time = F.datediff("ds", F.col("reading_time").cast("date")).between(
        -max_days_ahead, max_days_late
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.set_aside(quarantine, batch.rows.filter(~is_on_time))
        incoming = batch.rows.filter(is_on_time).select(*dedup_keys)
        days = readings.partitions_of(incoming)
        new_readings = incoming.distinct().join(
            readings.read(days), dedup_keys, "left_anti"
        )
        readings.append(add_fahrenheit(new_readings), gather=needs_repartition(days))

    run_stream(normal_readings, process_batch, f"{folder}/checkpoint", every)
    return readings


def plant_windows(
    raw: DataFrame,
    folder: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
    every: str | None = None,
) -> ChangeLog:
    """Maintain plant-wide sliding window aggregates in the ``windows`` change log.

    Each window has reading and anomaly counts, the maximum temperature and the mean of the normal
    readings. Windows stay open for late data, at the cost of one state row per ``slide``.
    """
    temperature = F.col("temperature")
    aggregates = (
        raw.filter(F.col("reading_time").isNotNull() & is_finite(temperature))
        .groupBy(F.window("reading_time", length, slide))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_anomaly(temperature)).alias("anomalies"),
            F.max(temperature).alias("max_c"),
            F.avg(F.when(is_normal(temperature), temperature)).alias("mean_normal_c"),
        )
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    changes = aggregates.select(
        *bounds, "readings", "anomalies", "max_c", "mean_normal_c"
    )
    windows = ChangeLog(changes, f"{folder}/windows", ["window_start"])
    windows.follow(changes, f"{folder}/checkpoint", every)
    return windows


def sensor_board(raw: DataFrame, folder: str, every: str | None = None) -> ChangeLog:
    """Maintain each sensor's latest reading in the ``board`` change log. Late data never overwrites a newer reading.

    Each row also has an ``overheated`` flag for that reading, the sensor's last anomaly time and its
    reading count. Ties on reading time are broken by the highest temperature.
    """
    reading_time = F.col("reading_time")
    temperature = F.col("temperature")
    latest = F.max(F.struct(reading_time, temperature))
    changes = (
        filter_timestamped_readings(raw)
        .groupBy("sensor_id")
        .agg(
            latest["reading_time"].alias("last_time"),
            latest["temperature"].alias("temperature"),
            is_anomaly(latest["temperature"]).alias("overheated"),
            F.max(F.when(is_anomaly(temperature), reading_time)).alias(
                "last_anomaly_time"
            ),
            F.count("*").alias("readings"),
        )
    )
    board = ChangeLog(changes, f"{folder}/board", ["sensor_id"])
    board.follow(changes, f"{folder}/checkpoint", every)
    return board


def overheat_alerts(
    raw: DataFrame,
    folder: str,
    max_gap: int = 30 * MINUTE,
    min_anomalies: int = 3,
    every: str | None = None,
) -> ChangeLog:
    """Maintain one row in ``alerts`` per burst of at least ``min_anomalies`` anomalies at most ``max_gap`` seconds apart.

    ``bursts`` also stores bursts below the threshold, since a late reading can extend one or merge two.
    Spark's session windows cannot retract results, so sessionization is done here: each batch reads only the
    bursts for its own sensors and nearby days, upserts those that changed and deletes those merged into others.
    """
    anomalies = filter_timestamped_readings(raw).filter(
        is_anomaly(F.col("temperature"))
    )
    singleton_bursts = anomalies.select(
        "sensor_id",
        F.col("reading_time").alias("started_at"),
        F.col("reading_time").alias("ended_at"),
        F.lit(1).cast("long").alias("anomalies"),
        F.col("temperature").alias("peak_c"),
    )
    key_columns = ["sensor_id", "ended_at"]
    partitioning = partition_by_day("ended_at")
    bursts, alerts = (
        ChangeLog(singleton_bursts, f"{folder}/{name}", key_columns, partitioning)
        for name in ("bursts", "alerts")
    )
    is_alert = F.col("anomalies") >= min_anomalies

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(bursts.table) or not (
            days := bursts.table.partitions_of(batch.rows)
        ):
            return
        # Readings in one max_gap period always share a burst, so pre-aggregating bounds the rows per sensor despite skew.
        period = period_index(to_seconds(F.col("started_at")), max_gap)
        partial_bursts = _aggregate_bursts(batch.rows.withColumn("burst", period))
        max_burst_days = bursts.table.mark(_MAX_BURST_DAYS_KEY) or 0
        gap_days = math.ceil(max_gap / DAY)
        nearby_days = _get_stored_days_in_range(
            bursts.table, days, gap_days, gap_days + max_burst_days
        )
        existing_bursts = checkpointed(
            bursts.read(nearby_days, matching=batch.rows.select("sensor_id"))
        )
        merged = checkpointed(
            _sessionize_bursts(existing_bursts.unionByName(partial_bursts), max_gap)
        )
        upserts = merged.subtract(existing_bursts)
        deletes = existing_bursts.join(merged, key_columns, "left_anti")
        max_burst_days = max(
            max_burst_days,
            merged.agg(F.max(F.datediff("ended_at", "started_at"))).first()[0],
        )
        alerts.record(batch, upserts.filter(is_alert), deletes.filter(is_alert))
        bursts.record(batch, upserts, deletes, {_MAX_BURST_DAYS_KEY: max_burst_days})

    run_stream(singleton_bursts, process_batch, f"{folder}/checkpoint", every)
    return alerts


def _get_stored_days_in_range(
    table: FileTable, days: list[date], days_before: int, days_after: int
) -> list[str]:
    """Return the table's date partitions in ``[day - days_before, day + days_after]`` for any day in ``days``."""
    ordinals = sorted(day.toordinal() for day in days)

    def is_in_range(partition: str) -> bool:
        ordinal = date.fromisoformat(partition).toordinal()
        return bisect_left(ordinals, ordinal - days_after) < bisect_left(
            ordinals, ordinal + days_before + 1
        )

    return list(filter(is_in_range, table.latest().spans))


def _sessionize_bursts(partial_bursts: DataFrame, max_gap: int) -> DataFrame:
    sensor_window = Window.partitionBy("sensor_id").orderBy("started_at")
    max_previous_end = F.max(to_seconds(F.col("ended_at"))).over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.when(
        to_seconds(F.col("started_at")) - max_previous_end <= max_gap, 0
    ).otherwise(1)
    return _aggregate_bursts(
        partial_bursts.withColumn("opens", is_new_burst).withColumn(
            "burst", F.sum("opens").over(sensor_window)
        )
    )


def _aggregate_bursts(partial_bursts: DataFrame) -> DataFrame:
    aggregates = partial_bursts.groupBy("sensor_id", "burst").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("anomalies").alias("anomalies"),
        F.max("peak_c").alias("peak_c"),
    )
    return aggregates.drop("burst")
