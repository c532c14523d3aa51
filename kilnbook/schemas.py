"""Record schemas. All timestamps are timezone-naive and are never converted between time zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maximum string lengths in the target tables, in characters.
MAX_KEY_LENGTH = 50
MAX_GRADE_LENGTH = 10


def text_field(name: str, max_length: int, nullable: bool = True) -> StructField:
    """Create a string field with a maximum length, used by both validation and database DDL."""
    return StructField(name, StringType(), nullable, {"max_length": max_length})


def get_max_length(field: StructField) -> int | None:
    """Return the maximum length of a field created by :func:`text_field`, or None for other fields."""
    return field.metadata.get("max_length")


# The measurement time is named "timestamp" in files and "reading_time" in DataFrames and tables.
LANDED_READING_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("temperature", DoubleType()),
        StructField("status", StringType()),
    ]
)

STAGED_READING_SCHEMA = StructType(
    [*LANDED_READING_SCHEMA, StructField("temperature_f", DoubleType())]
)

RUN_DATE_FIELD = StructField("ds", DateType())

READINGS_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        text_field("sensor_id", MAX_KEY_LENGTH),
        StructField("reading_time", TimestampNTZType()),
        StructField("temperature_c", FloatType()),
        StructField("temperature_f", FloatType()),
        StructField("created_at", TimestampNTZType(), nullable=False),
        RUN_DATE_FIELD,
    ]
)

CUSTOMERS_SCHEMA = StructType(
    [
        text_field("user_id", MAX_KEY_LENGTH, nullable=False),
        StructField("income", IntegerType()),
        StructField("loan_amt", IntegerType()),
        StructField("credit_score", IntegerType()),
        text_field("grade", MAX_GRADE_LENGTH),
        StructField("created_at", TimestampNTZType(), nullable=False),
    ]
)

SCORE_REQUEST_SCHEMA = StructType(
    [
        text_field("user_id", MAX_KEY_LENGTH, nullable=False),
        StructField("income", IntegerType(), nullable=False),
        StructField("loan_amt", IntegerType(), nullable=False),
    ]
)

SCORE_RESPONSE_SCHEMA = StructType(
    [
        text_field("user_id", MAX_KEY_LENGTH, nullable=False),
        StructField("credit_score", IntegerType(), nullable=False),
        text_field("grade", MAX_GRADE_LENGTH, nullable=False),
    ]
)

AMOUNT_COLUMNS = ("income", "loan_amt")
SCORE_COLUMNS = ("credit_score", "grade")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def create_single_row_df(spark: SparkSession, **values: str | float) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
