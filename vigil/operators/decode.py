"""Decoders from raw broker messages and crash reports to typed rows.

Each decoder adds the typed columns and a `reason` column to its input: NULL when the
message decodes, otherwise one of 'null', 'missing_field', 'bad_int', 'bad_bool',
'bad_number', 'bad_json', 'missing_key' or 'bad_time'.  `accepted` and `rejected`
split the result, so one decode serves both the table and the quarantine.  Decoders
are plain projections and work on batch and streaming DataFrames alike.

With `on_error="fail"` a decoder instead stops the job at the first message it
cannot decode, naming the message and the reason; this is the strict behaviour of
a producer-side parser that has no error handler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vigil.functions.parse import (
    field,
    jvm_trim,
    parse_bool,
    parse_decimal_float,
    parse_int,
    parse_long,
    parse_offset_time,
    split_fields,
)
from vigil.functions.timebucket import as_time_ms, day_offset
from vigil.sources.schemas import CRASH_REPORT_JSON

LOGIN_COLUMNS = ["user_id", "login_success", "error_id", "timestamp", "day_offset"]
# Column order of the user_logins table that login ingest keeps (key first).
LOGIN_TABLE_COLUMNS = ["user_id", "day_offset", "timestamp", "login_success", "error_id"]
ERROR_COLUMNS = ["error_id", "error_msg", "error_time"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]
CRASH_COLUMNS = ["userid", "createdtime", "doctype", "errorcode", "errorstring", "useragent"]


def _first_failure(value: Column, n_fields: Column, need: int, checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failed check, NULL when every check passes."""
    reason = F.when(value.isNull() | (jvm_trim(value) == ""), F.lit("null")).when(
        n_fields < need, F.lit("missing_field")
    )
    for parsed, why in checks:
        reason = reason.when(parsed.isNull(), F.lit(why))
    return reason


ON_ERROR = ("reject", "fail")


def _on_error(reason: Column, on_error: str, where: Column) -> Column:
    """`reason` as is when rejecting; when failing, an error raised for any reason."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    if on_error == "reject":
        return reason
    text = F.concat(F.lit("cannot decode "), where, F.lit(": "), reason)
    return F.when(reason.isNotNull(), F.raise_error(text)).cast("string")


def _message_at() -> Column:
    return F.concat(F.lit("message at part "), F.col("part_no").cast("string"), F.lit(" offset "),
                    F.col("msg_offset").cast("string"))


def _parsed_once(decoded: DataFrame, inputs: list[str]) -> DataFrame:
    """`decoded` with every column it added passed through a one-row generator.

    Spark pushes a filter on a derived column below the projection that derives it,
    copying the expression into the filter, and a filter shares no subexpressions:
    `reason IS NULL` would split and parse each field again for every reference to
    it.  A predicate on a generator's output stays above the generator, so
    `accepted` and `rejected` test values parsed once.  The input columns stay
    outside the generator, so filters on them still reach the scan.
    """
    added = [c for c in decoded.columns if c not in inputs]
    return decoded.select(*inputs, F.inline(F.array(F.struct(*added))))


def decode_logins(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Decode `user_id::login_success::error_id::timestamp` login messages."""
    parts = split_fields(F.col("msg_value"))
    df = messages.withColumn("_parts", parts)
    p = F.col("_parts")
    df = df.select(
        "*",
        parse_int(field(p, 0)).alias("user_id"),
        parse_bool(field(p, 1)).alias("login_success"),
        parse_int(field(p, 2)).alias("error_id"),
        parse_long(field(p, 3)).alias("timestamp"),
    )
    reason = _first_failure(
        F.col("msg_value"),
        F.size(p),
        4,
        [
            (F.col("user_id"), "bad_int"),
            (F.col("login_success"), "bad_bool"),
            (F.col("error_id"), "bad_int"),
            (F.col("timestamp"), "bad_int"),
            (as_time_ms(F.col("timestamp")), "bad_time"),
        ],
    )
    reason = _on_error(reason, on_error, _message_at())
    df = df.withColumn("day_offset", day_offset(F.col("timestamp"))).withColumn("reason", reason).drop("_parts")
    return _parsed_once(df, messages.columns)


def decode_errors(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Decode `error_id::error_msg::error_time` error messages.

    Text holding '::' shifts a word into the time field, which then fails to parse.
    """
    df = messages.withColumn("_parts", split_fields(F.col("msg_value")))
    p = F.col("_parts")
    df = df.select(
        "*",
        parse_int(field(p, 0)).alias("error_id"),
        field(p, 1).alias("error_msg"),
        parse_long(field(p, 2)).alias("error_time"),
    )
    reason = _first_failure(
        F.col("msg_value"),
        F.size(p),
        3,
        [(F.col("error_id"), "bad_int"), (F.col("error_time"), "bad_int")],
    )
    reason = _on_error(reason, on_error, _message_at())
    return _parsed_once(df.withColumn("reason", reason).drop("_parts"), messages.columns)


def decode_ratings(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Decode `user_id::movie_id::rating::timestamp` rating messages."""
    df = messages.withColumn("_parts", split_fields(F.col("msg_value")))
    p = F.col("_parts")
    df = df.select(
        "*",
        parse_int(field(p, 0)).alias("user_id"),
        parse_int(field(p, 1)).alias("movie_id"),
        parse_decimal_float(field(p, 2)).alias("rating"),
        parse_long(field(p, 3)).alias("timestamp"),
    )
    reason = _first_failure(
        F.col("msg_value"),
        F.size(p),
        4,
        [
            (F.col("user_id"), "bad_int"),
            (F.col("movie_id"), "bad_int"),
            (F.col("rating"), "bad_number"),
            (F.col("timestamp"), "bad_int"),
            (as_time_ms(F.col("timestamp")), "bad_time"),
        ],
    )
    reason = _on_error(reason, on_error, _message_at())
    return _parsed_once(df.withColumn("reason", reason).drop("_parts"), messages.columns)


def decode_crash_reports(reports: DataFrame, report_col: str = "report", on_error: str = "reject") -> DataFrame:
    """Parse JSON crash reports into error_log fields, keeping the report as `raw`.

    `errorcode` defaults to 'Crash'; `createdtime` must carry a +hhmm/-hhmm offset.
    """
    # The parser stops at the end of the first value.  Followed by an element that no report can
    # foresee, the text is one whole JSON value only if the array holds just these two.
    end = F.xxhash64(report_col).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), F.col(report_col), F.lit(',{"userid":"'), end, F.lit('"}]')),
        ArrayType(CRASH_REPORT_JSON),
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_corrupt_record",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    df = reports.withColumn("_values", parsed)
    whole = (F.size("_values") == 2) & (F.get("_values", F.lit(1))["userid"] == end)
    df = df.withColumn("_j", F.when(whole, F.get("_values", F.lit(0)))).drop("_values")
    j = F.col("_j")
    df = df.select(
        "*",
        j["userid"].alias("userid"),
        parse_offset_time(j["createdtime"]).alias("createdtime"),
        j["doctype"].alias("doctype"),
        F.coalesce(j["errorcode"], F.lit("Crash")).alias("errorcode"),
        j["errorstring"].alias("errorstring"),
        j["useragent"].alias("useragent"),
        F.col(report_col).alias("raw"),
    )
    reason = (
        F.when(F.col(report_col).isNull(), F.lit("null"))
        .when(j.isNull() | j["_corrupt_record"].isNotNull(), F.lit("bad_json"))
        .when(F.col("userid").isNull(), F.lit("missing_key"))
        .when(F.col("createdtime").isNull(), F.lit("bad_time"))
    )
    where = (
        F.concat(F.lit("report at offset "), F.col("msg_offset").cast("string"))
        if "msg_offset" in reports.columns
        else F.lit("report")
    )
    reason = _on_error(reason, on_error, where)
    return _parsed_once(df.withColumn("reason", reason).drop("_j"), reports.columns)


def accepted(decoded: DataFrame) -> DataFrame:
    """Rows that decoded, without the reason column."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame, source: Column | str, raw_col: str) -> DataFrame:
    """Rejected rows as (source, part_no, msg_offset, raw, reason) for the quarantine."""
    src = F.col(source) if isinstance(source, str) and source in decoded.columns else F.lit(source)
    return decoded.filter(F.col("reason").isNotNull()).select(
        src.alias("source"),
        F.col("part_no"),
        F.col("msg_offset"),
        F.col(raw_col).alias("raw"),
        F.col("reason"),
    )
