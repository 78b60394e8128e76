"""Decoding and encoding of click messages.

A click message is JSON text such as
``{"movieId":12,"timestamp":"2026-03-02 10:00:01"}``.  Decoding is lenient
where the producer is (quoted or fractional ids, a ``T`` separator,
fractional seconds) and strict everywhere else: anything that cannot be read
as a real click becomes null rather than failing the job, because Spark's
ANSI casts would otherwise raise on the first bad message.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two JSON fields of a click, read as raw text.  Keys match exactly
# (``MovieId`` is not ``movieId``).  The message is read as the first element
# of an array that ends in a marker: only then did the reader see it whole.
# The marker is drawn anew by every process, so that no message can hold it.
CLICK_JSON_SCHEMA = "array<struct<movieId: string, timestamp: string, _end: string>>"
END_MARKER = secrets.token_hex(16)
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A decimal number: optional sign, digits, optional fraction; and one with an exponent.
PLAIN_DECIMAL = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
EXPONENT_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?[eE][+-]?[0-9]+\z"
# A click time: yyyy-MM-dd HH:mm:ss, space or T, optional fraction of a second.
CLICK_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# Decode outcomes, in the order they are tested.
OUTCOMES = ("empty", "bad_json", "missing_field", "bad_movie_id", "bad_timestamp", "valid")


def message_text(value: Column) -> Column:
    """The message payload as text (bytes are kept as they are)."""
    return value.cast("string")


def click_fields(text: Column) -> Column:
    """The message and the marker after it, as an array; exactly two elements if the message is one JSON object."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"_end":"{END_MARKER}"}}]')), CLICK_JSON_SCHEMA, JSON_OPTIONS)


def parse_movie_id(text: Column) -> Column:
    """Integer part of a decimal id (``12.5`` gives 12); null when the text is
    not a decimal number or the id does not fit a signed 32-bit integer."""
    whole = F.regexp_extract(text, PLAIN_DECIMAL, 1)
    return (F.when(whole != "", whole.try_cast("int"))
            .when(text.rlike(EXPONENT_DECIMAL), text.try_cast("decimal(38,27)").try_cast("int")))


def parse_click_time(text: Column) -> Column:
    """A real calendar time ``yyyy-MM-dd HH:mm:ss[.f]`` read as UTC; else null.

    The ``Z`` suffix pins UTC whatever the session time zone; impossible
    dates and times (Feb 30, 25:61) fail the cast and give null.
    """
    return F.when(text.rlike(CLICK_TIME_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def decode_columns(value: Column, fields: Column) -> dict[str, Column]:
    """Column expressions for ``movie_id``, ``click_time`` and ``outcome``.

    ``fields`` is the parsed ``click_fields`` array of the message.  The
    outcome is the first rule that applies: ``empty`` (null or no bytes),
    ``bad_json`` (not UTF-8 or not a JSON object), ``missing_field``
    (``movieId`` or ``timestamp`` absent or JSON null), ``bad_movie_id``,
    ``bad_timestamp``, else ``valid``.  ``movie_id`` and ``click_time`` are
    null unless the message is a well-formed object, so a row has both
    exactly when its outcome is ``valid``.
    """
    text = message_text(value)
    message = F.get(fields, F.lit(0))
    well_formed = F.coalesce(F.is_valid_utf8(text) & (F.size(fields) == 2) & message.isNotNull()
                             & (F.get(fields, F.lit(1))["_end"] == END_MARKER), F.lit(False))
    movie_text = message["movieId"]
    time_text = message["timestamp"]
    movie_id = F.when(well_formed, parse_movie_id(movie_text))
    click_time = F.when(well_formed, parse_click_time(time_text))
    outcome = (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~well_formed, F.lit("bad_json"))
        .when(movie_text.isNull() | time_text.isNull(), F.lit("missing_field"))
        .when(movie_id.isNull(), F.lit("bad_movie_id"))
        .when(click_time.isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit("valid")))
    return {"movie_id": movie_id, "click_time": click_time, "outcome": outcome}


def encode_click(movie_text: Column, time_text: Column) -> Column:
    """The producer's JSON message: the id unquoted, the time text unchanged.

    Fields are copied verbatim, so a bad field yields a message the stream
    later drops, exactly as the producer would send it.
    """
    return F.concat(F.lit('{"movieId":'), movie_text, F.lit(',"timestamp":"'), time_text, F.lit('"}'))


def format_click_time(ts: Column) -> Column:
    """Timestamp text in the producer's ``yyyy-MM-dd HH:mm:ss`` format, as UTC.

    The instant is turned into its UTC wall-clock time first, so the text
    does not depend on the session time zone.
    """
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss")
