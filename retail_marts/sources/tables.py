"""Schemas and readers for the raw tables.

The sources have no key constraints. Only `event_id`, `post_id`, `seq` and the columns of the two export
tables are never null. Rows with the same `event_id` are duplicates; `post_id`, `seq` and `line_id` are unique.
Any other column may contain nulls or duplicate values.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
DATE = DateType()
MONEY = DecimalType(18, 2)
REAL = DoubleType()

# Amounts keep all their decimal places: they are stored as decimals up to this scale, and as doubles above it.
MAX_DECIMAL_PLACES = 10


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "web_events": columns(
        event_id=WHOLE,
        ts=TimestampNTZType(),
        user_id=WHOLE,
        event_name=TEXT,
        page_path=TEXT,
        source=TEXT,
        device=TEXT,
        search_term=TEXT,
        customer_id=WHOLE,
    ),
    "deal_uses": columns(
        customer_id=WHOLE,
        date=DATE,
        pricing_code=TEXT,
        deal=TEXT,
        discount=MONEY,
        revenue=MONEY,
        category=TEXT,
    ),
    "members": columns(
        customer_id=WHOLE,
        city=TEXT,
        signup_date=DATE,
        first_purchase=DATE,
        last_purchase=DATE,
    ),
    "coupons": columns(
        date=TEXT,
        coupon_code=TEXT,
        campaign=TEXT,
        sent=WHOLE,
        redeemed=WHOLE,
        expired=WHOLE,
        outstanding=WHOLE,
        discount=MONEY,
        revenue=MONEY,
    ),
    "newsletters": columns(
        date=DATE,
        campaign=TEXT,
        sent=WHOLE,
        opens=WHOLE,
        clicks=WHOLE,
        bounces=WHOLE,
        unsubscribers=WHOLE,
    ),
    "posts": columns(
        post_id=WHOLE,
        date=DATE,
        platform=TEXT,
        post_type=TEXT,
        title=TEXT,
        category=TEXT,
        likes=WHOLE,
        views=WHOLE,
        comments=WHOLE,
        shares=WHOLE,
        saves=WHOLE,
        watch_time=REAL,
        skip_rate=REAL,
    ),
    "follower_counts": columns(seq=WHOLE, date=DATE, platform=TEXT, followers=WHOLE),
    "appointments": columns(
        customer_id=WHOLE, date=DATE, service=TEXT, cancelled=TEXT, category=TEXT
    ),
    "till_sales": columns(customer_id=WHOLE, revenue=MONEY),
    "customer_segments": columns(customer_id=WHOLE, segment=TEXT),
    "export_files": columns(
        export_name=TEXT,
        target_table=TEXT,
        load_mode=TEXT,
        received=DATE,
        sep=TEXT,
        header=TEXT,
        date_columns=ArrayType(TEXT),
    ),
    "export_lines": columns(line_id=WHOLE, export_name=TEXT, line=TEXT),
}

# Column types for deal exports. Amounts may have more than two decimal places, which are preserved.
DEAL_EXPORT_TYPES = {
    field.name: REAL if field.dataType == MONEY else field.dataType
    for field in SCHEMAS["deal_uses"]
}

# These columns are absent from the exports; ingestion populates them with each record's position in the file.
LOAD_POSITION_COLUMNS = {"posts": "post_id", "follower_counts": "seq"}


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from the Parquet file or folder `<data_dir>/<name>.parquet`."""
    try:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingTableError(
            f"source table '{name}' is missing from {data_dir}"
        ) from error
    # Restore the declared column order, since Spark moves partition columns to the end.
    return df.selectExpr(*SCHEMAS[name].names)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
