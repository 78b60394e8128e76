"""Headered CSV inputs: ratings, catalogue and raw click-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


# Marks a null field in files this library writes, so that an empty text
# and a missing value stay different after a round trip.
NULL_MARK = r"\N"


def _reader(spark: SparkSession, null_value: str | None):
    reader = spark.read.option("header", True)
    return reader.option("nullValue", null_value) if null_value is not None else reader


def read_ratings(spark: SparkSession, path: str, infer: bool = False, null_value: str | None = None) -> DataFrame:
    """Ratings as ``user_id, movie_id, rating, rated_at``.

    A declared schema is the default; ``infer=True`` asks Spark to infer the
    types instead, at the cost of an extra pass over the files.  Empty fields
    are nulls unless ``null_value`` names another marker.
    """
    reader = _reader(spark, null_value)
    if infer:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schemas.RATINGS_CSV).csv(path)


def read_movies(spark: SparkSession, path: str, infer: bool = False, null_value: str | None = None) -> DataFrame:
    """Catalogue as ``movie_id, title, category``.

    A quoted title may hold line breaks, so each file is read as a whole.
    """
    reader = _reader(spark, null_value).option("multiLine", True)
    if infer:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schemas.MOVIES_CSV).csv(path)


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw click-log files as two text fields per line.

    Lines with another number of fields fail the read, as the producer does.
    """
    return (spark.read.option("header", True).option("mode", "FAILFAST")
            .schema(schemas.CLICK_LOG_CSV).csv(path))


def write_csv(df: DataFrame, path: str, null_value: str = NULL_MARK) -> None:
    """Write a headered CSV folder; an existing folder is an error.

    Values are written exactly: leading and trailing spaces are kept, and
    nulls are written as ``null_value`` so they read back apart from empty
    texts (read the files with the same ``null_value``).
    """
    (df.write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", null_value).csv(path))
