"""Schema validation for records, and guards that fail a job before it writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from kilnbook.functions.checks import fail_unless
from kilnbook.functions.text import is_too_long, is_whole_number, parse_int
from kilnbook.operators.tuning import evaluate_once
from kilnbook.schemas import get_max_length


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast fields to their ``schema`` types and add an ``errors`` column with each record's validation errors.

    ``errors`` is a comma-separated list of ``field:error_code`` in schema order, or null for a valid record.
    The error codes are ``missing``, ``too_long``, ``not_integer``, ``out_of_range`` and ``wrong_type``.
    Integers may be given as strings or with a zero fractional part. Invalid numbers become null;
    string fields and columns outside the schema are unchanged.
    """
    source_types = {field.name: field.dataType for field in records.schema}
    values, field_errors = [], []
    for field in schema:
        source = (
            F.col(field.name)
            if field.name in source_types
            else F.lit(None).cast(field.dataType)
        )
        value, cast_error = _convert(
            source, source_types.get(field.name, field.dataType), field.dataType
        )
        values.append(value.alias(field.name))
        field_errors.append(
            _fault(field, source, F.col("_converted")[field.name], cast_error)
        )
    converted = evaluate_once(records, _converted=F.struct(*values))
    errors = F.when(
        F.coalesce(*field_errors).isNotNull(), F.concat_ws(",", *field_errors)
    )
    fields = {name: F.col("_converted")[name] for name in schema.names}
    return converted.withColumns({**fields, "errors": errors}).drop("_converted")


def _convert(
    source: Column, source_type: DataType, target_type: DataType
) -> tuple[Column, Column]:
    """Return ``source`` cast to ``target_type``, and the error code to use if a non-null value becomes null."""
    if source_type == target_type:
        return source, F.lit(None)
    if target_type == IntegerType() and isinstance(source_type, StringType):
        is_integer = is_whole_number(source)
        int_value = parse_int(source)
    elif target_type == IntegerType() and isinstance(source_type, NumericType):
        is_integer = source % 1 == 0
        int_value = F.when(is_integer, source.try_cast("int"))
    else:
        return F.lit(None).cast(target_type), F.lit("wrong_type")
    return int_value, F.when(is_integer, "out_of_range").otherwise("not_integer")


def _fault(
    field: StructField, source: Column, converted: Column, cast_error: Column
) -> Column:
    """Return ``field:error_code``, or null if valid. Uses null checks to avoid parsing valid values again."""
    error = F.when(source.isNull(), None if field.nullable else "missing").when(
        converted.isNull(), cast_error
    )
    if max_length := get_max_length(field):
        error = error.when(is_too_long(converted, max_length), "too_long")
    return F.concat(F.lit(f"{field.name}:"), error.cast("string"))


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed :func:`validate_records`."""
    return validated.filter(F.col("errors").isNull()).drop("errors")


def filter_invalid_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed :func:`validate_records`."""
    return validated.filter(F.col("errors").isNotNull())


def enforce_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast records to ``schema``. An invalid record fails the action that reads it, so no extra pass is needed."""
    is_valid = fail_unless(
        F.col("errors").isNull(), "Invalid record: ", F.col("errors")
    )
    return validate_records(records, schema).filter(is_valid).drop("errors")


def require_rows(rows: DataFrame, message: str) -> DataFrame:
    """Return ``rows`` unchanged, or raise ValueError with ``message`` if it is empty."""
    if rows.isEmpty():
        raise ValueError(message)
    return rows
