"""All file contents in these tests are synthetic, and some are intentionally malformed."""

from kilnbook.plans.sensors.rewrites import file_readings_table, sync_changed_files


def test_many_small_files_are_loaded_by_few_tasks(spark, tmp_path, work):
    parallelism = spark.sparkContext.defaultParallelism
    table = file_readings_table(spark, f"{work}/readings")
    (tmp_path / "landing").mkdir()
    assert sync_changed_files(f"{work}/landing", f"{work}/staging", table).isEmpty()
    for i in range(100 * parallelism):
        (tmp_path / f"landing/site{i}_20260302.json").write_text(
            '[{"temperature": 20}]'
        )
    sync_changed_files(f"{work}/landing", f"{work}/staging", table)
    assert table.read().count() == 100 * parallelism
    assert len(list(tmp_path.glob("staging/csv/**/part-*.csv"))) <= parallelism
