"""Raw click-log files: replay into click messages, and line validation.

A click-log file is headered CSV (``movieId,timestamp``) with one click per
line.  The producer splits each line at every comma, dropping trailing empty
fields, and sends lines with exactly two fields as JSON messages; every other
line is quarantined here instead of stopping the whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.clicks import encode_click

HEADER = "movieId,timestamp"
BYTE_ORDER_MARK = "\ufeff"
# Digits only, for ids in the raw files.
ID_DIGITS = r"^[0-9]+\z"
# Exactly yyyy-MM-dd HH:mm:ss, for times in the raw files.
LOG_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _fields(text: Column) -> Column:
    """Split at every comma, dropping trailing empty fields."""
    return F.split(F.regexp_replace(text, ",+\\z", ""), ",", -1)


def replay_messages(lines: DataFrame) -> DataFrame:
    """Every data line with its field count and, for two-field lines, the message.

    Line 1 of each file is the header and is skipped; fields are copied
    unchanged into ``{"movieId":ID,"timestamp":"TS"}``.
    """
    data = lines.where(F.col("line_no") != 1)
    fields = _fields(_strip_cr(F.col("line")))
    return (data.select("file_name", "line_no", fields.alias("fields"))
            .select("file_name", "line_no", F.size("fields").alias("n_fields"),
                    F.when(F.size("fields") == 2,
                           encode_click(F.col("fields")[0], F.try_element_at("fields", F.lit(2))))
                    .alias("value")))


def line_classes(lines: DataFrame) -> DataFrame:
    """Each line with its class: header, empty, shape, bad_id, bad_time or valid."""
    text = _strip_cr(F.col("line"))
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")).otherwise(text)
    fields = _fields(text)
    first = F.try_element_at(fields, F.lit(1))
    second = F.try_element_at(fields, F.lit(2))
    good_id = first.rlike(ID_DIGITS) & first.try_cast("int").isNotNull()
    good_time = second.rlike(LOG_TIME) & F.concat(second, F.lit("Z")).try_cast("timestamp").isNotNull()
    line_class = (F.when(text == HEADER, F.lit("header"))
                  .when(text == "", F.lit("empty"))
                  .when(F.size(fields) != 2, F.lit("shape"))
                  .when(~good_id, F.lit("bad_id"))
                  .when(~good_time, F.lit("bad_time"))
                  .otherwise(F.lit("valid")))
    return lines.select("file_name", "line_no", line_class.alias("line_class"))


def click_log_quality_report(lines: DataFrame) -> DataFrame:
    """Number of lines per file and class."""
    return (line_classes(lines).groupBy("file_name", "line_class")
            .agg(F.count(F.lit(1)).alias("n_lines")))
