"""Declared schemas of the tables the jobs read and write.

Declared schemas spare Spark an inference pass over the input and make a
changed upstream type fail loudly instead of silently changing results.
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

CLICK_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

CLICK_LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RANKING_HISTORY = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])

RECO_STORE = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("packed", T.StringType()),
    T.StructField("cell_ts", T.TimestampType()),
])

RECO_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_key", T.StringType()),
])

USER_CLICKS = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("clicked_at", T.TimestampType()),
])

# The raw click-log text as the producer reads it: two text fields per line.
CLICK_LOG_CSV = "movie_id string, timestamp string"

# Ratings and catalogue as headered CSV files.
RATINGS_CSV = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES_CSV = "movie_id bigint, title string, category string"

BY_NAME = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "click_messages": CLICK_MESSAGES,
    "click_log_lines": CLICK_LOG_LINES,
    "ranking_history": RANKING_HISTORY,
    "reco_store": RECO_STORE,
    "reco_requests": RECO_REQUESTS,
    "user_clicks": USER_CLICKS,
}
