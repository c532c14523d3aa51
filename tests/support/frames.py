"""Helpers for converting and comparing rows across Python, Parquet, DuckDB and Spark."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from kilnbook.sources.datasets import DATASET_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow(rows, schema):
    rows, fields = list(rows), [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def write_datasets(folder, datasets):
    """Append one Parquet part file to each of the given datasets under `folder`."""
    for name, rows in datasets.items():
        dataset_dir = Path(folder, f"{name}.parquet")
        dataset_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow(rows, DATASET_SCHEMAS[name]),
            dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet",
        )
    return str(folder)


def read_dataset_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, treating NaN values as equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle, in bottom-up plan order."""

    def collect_counts(node):
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        children = node.children()
        counts = [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan().executedPlan())


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in DATASET_SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result.

    Row order is ignored, and floating-point values are compared with a small tolerance.
    """
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-12, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            mismatches = [
                (actual_value, expected_value)
                for actual_value, expected_value in pairs
                if actual_value != expected_value
            ]
            raise AssertionError((name, mismatches[:5]))
