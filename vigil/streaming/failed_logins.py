"""Failed logins with the text of their error, kept current while both kinds of message arrive.

Logins and error messages are joined as streams on the error id, without a time limit: whichever
comes second finds the other in the join's state.  Every login and every pair is logged once.  The
row of a login is the newest pair of its last arrival, so a later message with the same error id
replaces the text of every login that names it, and a later success takes the row away.  A batch
costs what it brings and what it matches, however many logins came before.

State grows with the number of failed logins and error messages.  It is kept in RocksDB on disk, and
an error id that very many logins name is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators import decode
from vigil.operators.keyed import latest
from vigil.plans import current as cur
from vigil.plans import ingest as batch_ingest
from vigil.sinks.snapshots import read_compacted
from vigil.sinks.store import new_run_dir
from vigil.sources.messages import stream_messages
from vigil.sources.schemas import KEYS
from vigil.sources.tables import table_path
from vigil.streaming import ingest

COLUMNS = ["user_id", "day_offset", "timestamp", "error_id", "error_msg", "error_time"]
SPREAD = 8
_STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def login_outcomes(logins: DataFrame, errors: DataFrame) -> DataFrame:
    """Every accepted login, and again with every accepted error message that it names.

    `login_at` and `error_at` are the arrivals of both messages; a login without a message has no
    error_at, error_msg or error_time.
    """
    arrival = F.struct(*ingest.ARRIVAL)
    tried = decode.accepted(decode.decode_logins(logins)).select(*decode.LOGIN_TABLE_COLUMNS, arrival.alias("login_at"))
    told = decode.accepted(decode.decode_errors(errors)).select(
        F.col("error_id").alias("_id"), "error_msg", "error_time", arrival.alias("error_at"),
        F.explode(F.array(*[F.lit(i) for i in range(SPREAD)])).alias("_part"),
    )
    part = F.pmod(F.xxhash64(*KEYS["user_logins"]), F.lit(SPREAD)).cast("int")
    failed = tried.where("NOT login_success").withColumn("_of", part)
    pairs = failed.join(told, (F.col("error_id") == F.col("_id")) & (F.col("_of") == F.col("_part")))
    return tried.unionByName(pairs.drop("_id", "_of", "_part"), allowMissingColumns=True)


def newest(log: DataFrame) -> DataFrame:
    """Per login the newest error message of its last arrival."""
    return latest(log, KEYS["user_logins"], ["login_at", "error_at"])


def start_failed_logins(spark: SparkSession, messages_path: str, out_dir: str, cadence: str | None = None) -> StreamingQuery:
    """Keep the failed_logins table below `out_dir` current from the messages at `messages_path`."""
    own = spark.newSession()
    own.conf.set(*_STATE_STORE)
    outcomes = login_outcomes(stream_messages(own, messages_path, "login_msgs"), stream_messages(own, messages_path, "error_msgs"))
    return ingest.start_update_log(outcomes, out_dir, "failed_logins", cadence, mode="append")


def failed_logins(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current failed logins; error_msg and error_time are NULL until their message has come."""
    log = read_compacted(spark, f"{out_dir}/failed_logins")
    return newest(log).where("NOT login_success").select(*COLUMNS)


def stream_failed_logins(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins with their error text from the stored messages, read as streams."""
    out_dir = new_run_dir(spark, "stream_failed_logins")
    ingest._await(spark, [start_failed_logins(spark, table_path(root, "broker_messages"), out_dir)])
    return failed_logins(spark, out_dir)


# Reference SQL (DuckDB, tables as views).
FAILED_LOGINS_SQL = f"""
WITH arrivals AS (SELECT DISTINCT part_no, msg_offset, broker_time FROM broker_messages WHERE topic = 'login_msgs'),
logins AS (
  SELECT * FROM ({batch_ingest.DECODE_LOGINS_SQL}) JOIN arrivals USING (part_no, msg_offset)
  QUALIFY row_number() OVER (PARTITION BY user_id, day_offset, "timestamp"
                             ORDER BY broker_time DESC, part_no DESC, msg_offset DESC) = 1
)
SELECT user_id, day_offset, "timestamp", error_id, error_msg, error_time
FROM logins LEFT JOIN ({cur.ERROR_MSGS_TABLE_SQL}) USING (error_id) WHERE NOT login_success
"""
