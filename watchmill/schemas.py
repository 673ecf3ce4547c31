"""Schemas shared by the readers, operators and stored tables."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LOG_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_date", DateType()),
        StructField("line", StringType()),
    ]
)

# duration_watched is in minutes. timestamp is the raw logged start time and may not be a valid timestamp.
PLAY_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("duration_watched", LongType()),
        StructField("timestamp", StringType()),
    ]
)

# The fields of the catalogue export, in file order.
MOVIE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
        StructField("subscription_price", StringType()),
        StructField("release_date", StringType()),
        StructField("country", StringType()),
    ]
)

WAREHOUSE_PARTITION_COLUMNS = ("year", "country")

WAREHOUSE_SCHEMA = StructType(
    [
        *PLAY_SCHEMA,
        *(
            field
            for field in MOVIE_SCHEMA
            if field.name not in WAREHOUSE_PARTITION_COLUMNS
        ),
        StructField("year", IntegerType()),
        MOVIE_SCHEMA["country"],
    ]
)
