"""Maintenance jobs for the readings table and related outputs: quarantine, deduplication, merges and export."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kilnbook.functions.checks import first_matching_reason
from kilnbook.functions.clock import day_range_filter
from kilnbook.functions.temperature import (
    to_fahrenheit,
    is_anomaly,
    is_finite,
    is_normal,
)
from kilnbook.operators.keyed import latest_per_key
from kilnbook.operators.readings import (
    add_fahrenheit,
    has_long_sensor_id,
    filter_normal_readings,
    filter_timestamped_readings,
    filter_by_run_dates,
    to_load_schema,
)
from kilnbook.operators.skew import skew_aware_join
from kilnbook.session import checkpointed
from kilnbook.sources.folder_table import (
    FileTable,
    partition_by_column,
    get_compatible_table,
    needs_repartition,
)
from kilnbook.sources.tables import (
    Table,
    append_readings,
    ensure_table,
    overwrite_run_date,
)

_BY_READING_DATE = partition_by_column("reading_date")
_CHECKSUM_VERSION_KEY = "summed up to version"


def quarantine_anomalies(
    raw: DataFrame, accepted_dir: str, quarantine_dir: str, run_dates: Iterable[date]
) -> DataFrame:
    """Split the readings of ``run_dates`` between two date-partitioned directories and return the quarantined rows.

    The quarantine holds the rows that the daily job drops, tagged with the first matching ``reason``.
    """
    run_dates = list(run_dates)
    temperature = F.col("temperature")
    reason = first_matching_reason(
        no_temperature=~is_finite(temperature),
        overheat=is_anomaly(temperature),
        long_sensor_id=has_long_sensor_id(),
    )
    overwrite_run_date(raw.filter(reason.isNull()), accepted_dir, run_dates)
    return _write_quarantine(raw, reason, quarantine_dir, run_dates).read()


def _write_quarantine(
    readings: DataFrame, reason: Column, quarantine_dir: str, run_dates: list[date]
) -> FileTable:
    with_reason = readings.filter(reason.isNotNull()).withColumn("reason", reason)
    return overwrite_run_date(with_reason, quarantine_dir, run_dates, gather=True)


def deduplicate_loads(readings: DataFrame) -> DataFrame:
    """Drop the duplicates appended by repeated loads.

    Duplicates within a reading's first load came from the sensor and are kept. The join key is a
    struct, which makes the comparison null-safe. Only readings loaded more than once are joined back.
    """
    keyed = readings.withColumn(
        "reading",
        F.struct("sensor_id", "reading_time", "temperature_c", "temperature_f"),
    )
    load_times = keyed.groupBy("reading").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    reloaded = load_times.filter(F.col("first") < F.col("last"))
    joined = skew_aware_join(keyed, reloaded, ["reading"], "left")
    return joined.filter(
        F.col("first").isNull() | (F.col("created_at") == F.col("first"))
    ).select(*readings.columns)


def deduplicate_readings_table(table: Table) -> None:
    """Overwrite the table with the result of :func:`deduplicate_loads`."""
    table.replace(deduplicate_loads(table.read()))


def merge_readings(
    raw: DataFrame, table: Table, quarantine_dir: str, now: datetime | None = None
) -> None:
    """Insert the normal readings that are not yet in the table, so that resending readings is idempotent.

    The merge key is the sensor id, reading time and temperature as stored in the table. Normal
    readings with an invalid key are written to ``quarantine_dir``. Existing rows are compared only
    for the reading dates present in the new data.
    """
    normal_readings = filter_normal_readings(raw)
    reason = first_matching_reason(
        no_sensor_id=F.col("sensor_id").isNull(),
        long_sensor_id=has_long_sensor_id(),
        no_reading_time=F.col("reading_time").isNull(),
    )
    reading_time = F.col("reading_time")
    invalid_rows, run_dates, reading_dates = _get_invalid_rows_and_dates(raw, reason)
    _write_quarantine(invalid_rows, reason, quarantine_dir, run_dates)

    keys = ["sensor_id", "reading_time", "temperature_c"]
    candidates = (
        to_load_schema(add_fahrenheit(normal_readings.filter(reason.isNull())))
        .groupBy(*keys)
        .agg(F.min("temperature_f").alias("temperature_f"), F.min("ds").alias("ds"))
    )
    existing = (
        ensure_table(table)
        .read()
        .filter(day_range_filter(reading_time, reading_dates))
        .select(*keys)
        .distinct()
    )
    append_readings(
        candidates.join(existing, keys, "left_anti"),
        table,
        now,
        gather=needs_repartition(run_dates),
    )


def _get_invalid_rows_and_dates(
    raw: DataFrame, reason: Column
) -> tuple[DataFrame, list[date], list[date]]:
    """Return the normal readings with a ``reason``, plus all run dates and reading dates in ``raw``, in one pass.

    The readings are checkpointed because the run dates to overwrite must be known before writing the quarantine.
    Dates are observed as strings to avoid JVM calendar and time zone conversions.
    """
    observation = Observation()
    columns = ("ds", "reading_time")
    metrics = [
        F.collect_set(F.col(name).cast("date")).cast("array<string>").alias(name)
        for name in columns
    ]
    invalid_rows = checkpointed(
        filter_normal_readings(raw.observe(observation, *metrics)).filter(
            reason.isNotNull()
        )
    )
    run_dates, reading_dates = (
        [date.fromisoformat(day) for day in observation.get[name]] for name in columns
    )
    return invalid_rows, run_dates, reading_dates


def export_readings(readings: DataFrame, folder: str) -> FileTable:
    """Incrementally export the rows whose ``id`` is not yet in ``folder``, partitioned by reading date.

    A high-water mark would not work: ids may not follow load order, and late-arriving rows land in old partitions.
    Instead, daily checksums of the source are compared with the target's stored checksums, and target
    files are read only for the dates that differ.
    """
    reading_time = F.col("reading_time")
    source = readings.withColumn("reading_date", reading_time.cast("date"))
    target = ensure_table(get_compatible_table(source, folder, _BY_READING_DATE))
    if stale_dates := target.partitions_of(
        _daily_checksums(source).subtract(_refresh_stored_checksums(target))
    ):
        is_stale_date = (
            F.col("reading_date")
            .cast("string")
            .isin([str(day) for day in stale_dates if day])
        )
        candidates = source.filter(
            day_range_filter(reading_time, stale_dates)
            & (is_stale_date | reading_time.isNull())
        )
        target.append(
            candidates.join(target.read(stale_dates), "id", "left_anti"),
            gather=needs_repartition(stale_dates),
        )
        _refresh_stored_checksums(target)
    return target


def _daily_checksums(readings: DataFrame) -> DataFrame:
    return readings.groupBy("reading_date").agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64("id")).alias("ids")
    )


def _refresh_stored_checksums(table: FileTable) -> DataFrame:
    """Update the stored checksums of partitions with new rows, then return all of the table's daily checksums."""
    checksums = get_compatible_table(
        _daily_checksums(table.read([])), f"{table.path}/_checksums"
    )
    snapshot = table.latest()
    if changed_partitions := snapshot.changed_since(
        checksums.mark(_CHECKSUM_VERSION_KEY) or 0
    ):
        combined = checksums.read().unionByName(
            _daily_checksums(table.read(changed_partitions))
        )
        latest_checksums = latest_per_key(combined, ["reading_date"], ["rows"])
        checksums.replace_partitions(
            latest_checksums, [None], {_CHECKSUM_VERSION_KEY: snapshot.version}
        )
    return checksums.read()


def merge_daily_summary(
    raw: DataFrame, folder: str, run_dates: Iterable[date]
) -> DataFrame:
    """Merge runs into the stored aggregates per sensor and reading date, and return the updated summary.

    The table stores partial aggregates, so earlier readings are never reread and only the affected
    partitions are rewritten. Merged runs are recorded in the same commit, so a resubmitted run is skipped.
    """
    table = get_compatible_table(_to_daily_stats(raw), folder, _BY_READING_DATE)
    merged_runs = ensure_table(table).latest().marks
    pending_runs = {
        f"merged run {day}": day
        for day in run_dates
        if f"merged run {day}" not in merged_runs
    }
    if pending_runs:
        new_stats = checkpointed(
            _aggregate_daily_stats(
                _to_daily_stats(filter_by_run_dates(raw, pending_runs.values()))
            )
        )
        partitions = table.partitions_of(new_stats)
        combined = _aggregate_daily_stats(table.read(partitions).unionByName(new_stats))
        table.replace_partitions(
            combined,
            partitions,
            dict.fromkeys(pending_runs, 1),
            gather=len(partitions) > 1,
        )
    mean = F.try_divide("sum_c", "normal_readings")
    return table.read().select(
        "sensor_id",
        "reading_date",
        "normal_readings",
        "anomalies",
        "min_c",
        "max_c",
        mean.alias("mean_c"),
        to_fahrenheit(mean).alias("mean_f"),
        "last_ds",
    )


def _to_daily_stats(raw: DataFrame) -> DataFrame:
    is_normal_reading = is_normal(F.col("temperature"))
    return filter_timestamped_readings(raw).select(
        "sensor_id",
        F.col("reading_time").cast("date").alias("reading_date"),
        is_normal_reading.cast("long").alias("normal_readings"),
        (~is_normal_reading).cast("long").alias("anomalies"),
        *(
            F.when(is_normal_reading, F.col("temperature")).alias(name)
            for name in ("min_c", "max_c", "sum_c")
        ),
        F.col("ds").alias("last_ds"),
    )


def _aggregate_daily_stats(stats: DataFrame) -> DataFrame:
    agg_funcs = {
        "normal_readings": F.sum,
        "anomalies": F.sum,
        "min_c": F.min,
        "max_c": F.max,
        "sum_c": F.sum,
        "last_ds": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return stats.groupBy("sensor_id", "reading_date").agg(*agg_exprs)
