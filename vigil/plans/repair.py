"""Rejected messages whose meaning is still certain, brought into the tables they were meant for.

Error text may hold the '::' that separates fields; a message's first and last field still say where
the text begins and ends.  A crash report may lack its user while the message key names it.  All else
must decode as usual, and accepted messages keep their meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.parse import FIELD_SEPARATOR, field, jvm_trim, parse_int, parse_long, split_fields
from vigil.functions.timebucket import epoch_ms
from vigil.operators import decode
from vigil.operators.keyed import latest
from vigil.plans import current as cur
from vigil.plans.ingest import decode_with_quarantine
from vigil.sinks.store import new_run_dir, next_version, write_version
from vigil.sources.messages import read_messages
from vigil.sources.schemas import KEYS
from vigil.sources.tables import table_path


def _replace(decoded: DataFrame, certain: Column, fields: dict[str, Column]) -> DataFrame:
    """Take `fields` where a rejected row's meaning is `certain`; adds `repaired`."""
    repaired = F.col("reason").isNotNull() & F.coalesce(certain, F.lit(False))
    marked = decoded.withColumn("repaired", repaired)
    taken = {name: F.when(F.col("repaired"), value).otherwise(F.col(name)) for name, value in fields.items()}
    return marked.withColumns({**taken, "reason": F.when(~F.col("repaired"), F.col("reason"))})


def repair_errors(decoded: DataFrame) -> DataFrame:
    """Decoded error messages, where rejects with more than three fields take all between the first and last as text."""
    parts = split_fields(F.col("msg_value"))
    error_id, error_time = parse_int(field(parts, 0)), parse_long(jvm_trim(F.element_at(parts, -1)))
    text = F.array_join(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 2, F.lit(0))), FIELD_SEPARATOR)
    certain = (F.size(parts) > 3) & error_id.isNotNull() & error_time.isNotNull()
    return _replace(decoded, certain, {"error_id": error_id, "error_msg": jvm_trim(text), "error_time": error_time})


def repair_reports(decoded: DataFrame) -> DataFrame:
    """Decoded crash reports, where those without a userid belong to the user that the message key names."""
    certain = (F.col("reason") == "missing_key") & F.col("msg_key").isNotNull() & F.col("createdtime").isNotNull()
    return _replace(decoded, certain, {"userid": F.col("msg_key")})


def repair(messages: DataFrame, reports: DataFrame, out_dir: str) -> DataFrame:
    """Write error_msgs and error_log with repaired messages among the accepted ones; return the current repaired rows.

    What remains rejected is written with its reason below `out_dir/decoded/<table>`, where `quarantined`
    reads it.  The tables depend on the messages alone, so repairing again writes the same rows.
    """
    spark = messages.sparkSession
    jobs = [
        ("error_msgs", repair_errors(decode.decode_errors(messages.where("topic = 'error_msgs'"))), "topic", "msg_value",
         decode.ERROR_COLUMNS, cur.ARRIVAL, [F.col("error_id").cast("string"), F.col("error_time"), F.col("error_msg")]),
        ("error_log", repair_reports(decode.decode_crash_reports(reports)), "crash_reports", "report",
         decode.CRASH_COLUMNS, ["msg_offset"], [F.col("userid"), epoch_ms(F.col("createdtime")), F.col("errorstring")]),
    ]
    found = []
    for table, decoded, source, raw, columns, order, (row_id, time, text) in jobs:
        staged = next_version(spark, f"{out_dir}/decoded/{table}")
        kept = decode_with_quarantine(decoded, [*cur.ARRIVAL, *columns, "repaired"], source, raw, staged)
        newest = latest(kept, KEYS[table], order)
        write_version(newest.select(*columns), f"{out_dir}/{table}")
        found.append(newest.where("repaired").select(F.lit(table).alias("table_name"), row_id.alias("id"), time.alias("time"), text.alias("text")))
    return found[0].unionByName(found[1])


def repair_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored messages and reports; the rows of both tables that come from a repaired message."""
    messages = read_messages(spark, table_path(root, "broker_messages"), "error_msgs")
    reports = cur.read_crash_reports(spark, table_path(root, "crash_reports"))
    return repair(messages, reports, new_run_dir(spark, "repair_rejected_messages"))
