"""Structured Streaming ingest: decode broker messages and crash reports into keyed tables.

Every ingest query decodes with the same projections as the batch jobs and writes
each micro-batch with `foreachBatch`, in one pass, into the table's append-only
folder: accepted rows under `outcome=accepted` (the table's write log) and
rejected rows, with their raw text and reason, under `outcome=rejected` (the
quarantine).  A micro-batch lands in its own `batch=<id>` folder, written once: a
batch replayed after a failure finds its folder committed and skips it, and the
query checkpoint makes the source resume where it stopped, so restarts neither
lose nor double rows.

The current table is the latest write per key, ordered by the arrival columns the
table names (for messages: broker_time, part_no, msg_offset).  The order comes
from the data, not from the batch, so replays and late arrivals resolve the same
way.  `vigil.streaming.compaction` compacts such a log into its current rows.

Counts and the sums behind moving averages are streaming aggregations with a 10 minute watermark
in update mode; every update of a group is logged with its batch id, and the
newest update per group is the group's value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.operators import decode, lateness
from vigil.operators.keyed import first_arrival, latest
from vigil.operators.ratings import moving_average_of_slices, slice_sums
from vigil.operators.search import postings
from vigil.plans import crashlog
from vigil.plans import ingest as batch_ingest
from vigil.sinks.snapshots import read_compacted
from vigil.sinks.store import new_run_dir, read_versioned, write_version
from vigil.sources.messages import read_crash_reports, stream_crash_reports, stream_messages
from vigil.sources.schemas import KEYS
from vigil.sources.tables import table_path

ARRIVAL = ["broker_time", "part_no", "msg_offset"]
WATERMARK = "10 minutes"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch_once(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to `folder/batch=<id>` unless that batch is committed."""
    path = f"{folder}/batch={batch_id}"
    if _exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """All logged batches of a folder (with their `batch` column), None when empty."""
    if not _exists(spark, folder):
        return None
    return spark.read.parquet(folder)


def _start(writer, name: str, checkpoint: str, cadence: str | None):
    """Start a query with its checkpoint: available-now when `cadence` is None, else on that cadence."""
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if cadence is None else writer.trigger(processingTime=cadence)
    return writer.start()


def start_keyed_ingest(
    decoded: DataFrame,
    out_dir: str,
    table: str,
    columns: Sequence[str],
    order: Sequence[str],
    source: str,
    raw_col: str,
    cadence: str | None = None,
    extra: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a query logging the rows of `decoded` into `out_dir/<table>`.

    Each batch is decoded once and written once, partitioned by outcome: accepted
    rows are the table's write log, rejected rows its quarantine (see
    `table_log` and `quarantine`).  `cadence` is a processing-time trigger such as
    '1 second'; None processes what is available and stops.
    `extra(accepted_rows, batch_id)` runs after the table write of each batch, on
    the accepted rows as written.
    """
    table_dir = f"{out_dir}/{table}"
    keep = list(dict.fromkeys([*columns, *order]))
    src = F.col(source) if source in decoded.columns else F.lit(source)
    ok = F.col("reason").isNull()
    rows = decoded.select(
        *keep,
        *[c for c in ("part_no", "msg_offset") if c not in keep],
        src.alias("source"),
        F.when(~ok, F.col(raw_col)).alias("raw"),
        F.col("reason"),
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )
    schema = rows.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table_dir, batch_id, ["outcome"])
        if extra is not None:
            written = batch.sparkSession.read.schema(schema).parquet(f"{table_dir}/batch={batch_id}")
            extra(written.filter(F.col("outcome") == ACCEPTED).select(*keep), batch_id)

    writer = rows.writeStream.foreachBatch(write)
    return _start(writer, f"ingest_{table}_{abs(hash(out_dir)) % 10**8}", f"{out_dir}/_checkpoints/{table}", cadence)


ACCEPTED = "accepted"
REJECTED = "rejected"


def table_log(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """Accepted writes of an ingested table, with their `batch`; None before the first batch."""
    log = read_log(spark, f"{out_dir}/{table}")
    if log is None:
        return None
    return log.filter(F.col("outcome") == ACCEPTED).drop("outcome", "source", "raw", "reason")


def quarantine(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """Rejected messages of an ingested table as (source, part_no, msg_offset, raw, reason, batch)."""
    log = read_log(spark, f"{out_dir}/{table}")
    if log is None:
        return None
    return log.filter(F.col("outcome") == REJECTED).select(*batch_ingest.QUARANTINE_COLUMNS, "batch")


def current_table(
    spark: SparkSession, out_dir: str, table: str, columns: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """The current rows of an ingested table: the latest write per key since its last compaction."""
    log = read_compacted(spark, f"{out_dir}/{table}", f"outcome={ACCEPTED}")
    if log is None:
        return None
    return latest(log, KEYS[table], [*order, "batch"]).select(*columns)


def _await(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Run every query until it has processed all available input, then stop it.

    A query on a processing-time trigger keeps its cadence while it catches up; an
    available-now query ends by itself.  The first failure stops the other queries
    and is raised; the checkpoints let a later run resume where each one stopped.
    """
    with ThreadPoolExecutor(len(queries)) as waiting:
        try:
            for caught_up in as_completed([waiting.submit(q.processAllAvailable) for q in queries]):
                caught_up.result()
        finally:
            for q in queries:
                if q.isActive:
                    q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_until(stopping: Callable[[], bool], queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Keep queries on processing-time triggers running until `stopping()` is true or one of them ends.

    Catching up with the input stops nothing.  When one query ends, all stop, and its failure,
    if it had one, is raised.  The checkpoints let a later run resume where each one stopped.
    """
    try:
        while not stopping():
            if any([q.awaitTermination(poll_seconds / len(queries)) for q in queries]):
                return
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


# Message topics: decoder, table, columns.
TOPIC_JOBS = {
    "login_msgs": (decode.decode_logins, "user_logins", decode.LOGIN_TABLE_COLUMNS),
    "error_msgs": (decode.decode_errors, "error_msgs", decode.ERROR_COLUMNS),
    "ratings": (decode.decode_ratings, "rating_by_movie", ["movie_id", "user_id", "rating", "timestamp"]),
}


def start_topic_ingest(
    spark: SparkSession, messages_path: str, topic: str, out_dir: str, cadence: str | None = None,
    subscribed: DataFrame | None = None,
) -> StreamingQuery:
    """Start ingest of one topic of the broker messages into its keyed table."""
    decoder, table, columns = TOPIC_JOBS[topic]
    src = subscribed if subscribed is not None else stream_messages(spark, messages_path, topic)
    decoded = decoder(src.filter(F.col("topic") == topic))
    return start_keyed_ingest(decoded, out_dir, table, columns, ARRIVAL, "topic", "msg_value", cadence)


def run_topic(spark: SparkSession, root: str, topic: str, cadence: str | None = None) -> DataFrame:
    """Ingest one topic from the stored messages to the end and return the current table."""
    out_dir = new_run_dir(spark, f"stream_{topic}")
    _await(spark, [start_topic_ingest(spark, table_path(root, "broker_messages"), topic, out_dir, cadence)])
    _, table, columns = TOPIC_JOBS[topic]
    return current_table(spark, out_dir, table, columns, ARRIVAL)


def stream_logins(spark: SparkSession, root: str) -> DataFrame:
    """user_logins kept current from the login message stream."""
    return run_topic(spark, root, "login_msgs")


def stream_errors(spark: SparkSession, root: str) -> DataFrame:
    """error_msgs kept current from the error message stream."""
    return run_topic(spark, root, "error_msgs")


def stream_ratings(spark: SparkSession, root: str) -> DataFrame:
    """rating_by_movie kept current from the rating stream, on a 2 second cadence."""
    return run_topic(spark, root, "ratings", RATINGS_CADENCE)


TELEMETRY_TOPICS = "login_msgs, error_msgs,login_msgs"
TELEMETRY_CADENCE = "1 second"
RATINGS_CADENCE = "2 seconds"


def telemetry(spark: SparkSession, root: str, out_dir: str, topics: str = TELEMETRY_TOPICS,
              cadence: str | None = None) -> DataFrame:
    """Run login and error ingest together, each with its own checkpoint and table.

    The subscription is parsed once (names trimmed, repeats once); each query reads
    its own topic, and the first failure stops both.  Returns per topic the messages
    read, accepted, rejected and the keys of its table.
    """
    from vigil.sources.messages import parse_topics

    path = table_path(root, "broker_messages")
    names = parse_topics(topics)
    queries = [start_topic_ingest(spark, path, t, out_dir, cadence) for t in names]
    _await(spark, queries)
    return topic_report(spark, path, out_dir, names)


REPORT_COUNTS = ["messages", "accepted", "rejected", "keys"]


def topic_report(spark: SparkSession, messages_path: str, out_dir: str, names: Sequence[str]) -> DataFrame:
    """Per topic: messages stored, rows accepted and rejected by ingest, keys of its table.

    One plan: each source contributes (topic, which count) rows that are summed per
    topic after a partial aggregation, so the report is a single job whatever the
    number of topics.
    """
    def tagged(df: DataFrame | None, topic: Column | str, which: str) -> list[DataFrame]:
        if df is None:
            return []
        t = topic if isinstance(topic, Column) else F.lit(topic)
        return [df.select(t.alias("topic"), *[F.lit(int(c == which)).alias(c) for c in REPORT_COUNTS])]

    parts = tagged(batch_ingest.read_messages(spark, messages_path, names), F.col("topic"), "messages")
    for t in names:
        _, table, columns = TOPIC_JOBS[t]
        parts += tagged(table_log(spark, out_dir, table), t, "accepted")
        parts += tagged(quarantine(spark, out_dir, table), t, "rejected")
        parts += tagged(current_table(spark, out_dir, table, columns, ARRIVAL), t, "keys")
    every = spark.createDataFrame([(t,) for t in names], "topic string").select(
        "topic", *[F.lit(0).alias(c) for c in REPORT_COUNTS]
    )
    rows = every
    for part in parts:
        rows = rows.unionByName(part)
    return rows.groupBy("topic").agg(*[F.sum(c).cast("bigint").alias(c) for c in REPORT_COUNTS])


def stream_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Login and error ingest as one job; what each topic contributed."""
    return telemetry(spark, root, new_run_dir(spark, "stream_telemetry"), cadence=TELEMETRY_CADENCE)


# Crash reports.

CRASH_ORDER = ["msg_offset", "broker_time"]  # reports of one offset are copies


def start_archive(reports: DataFrame, archive_dir: str, checkpoint: str, cadence: str | None = None) -> StreamingQuery:
    """Archive every raw report, parsed or not, partitioned by received day.

    However late a report arrives, it is kept.  A redelivered record (same msg_offset, identical
    by promise) is skipped by looking up the archived days that the batch touches, so the
    stream holds no state, and a replayed batch appends nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_ingest.append_archive(batch_ingest.archive_reports(batch), archive_dir)

    writer = reports.writeStream.foreachBatch(write)
    return _start(writer, f"archive_{abs(hash(archive_dir)) % 10**8}", checkpoint, cadence)


def start_crash_ingest(
    reports: DataFrame, out_dir: str, cadence: str | None = None, index: bool = False, then: Callable[[DataFrame, int], None] | None = None
) -> StreamingQuery:
    """Ingest crash reports into error_log; with `index`, also post each batch's words, else do `then` with its rows."""
    extra = (lambda good, batch_id: _index_batch(good, out_dir, batch_id)) if index else then
    return start_keyed_ingest(
        decode.decode_crash_reports(reports), out_dir, "error_log", decode.CRASH_COLUMNS, CRASH_ORDER,
        "crash_reports", "report", cadence, extra,
    )


def stream_crash_log(spark: SparkSession, root: str) -> DataFrame:
    """error_log kept current from the crash-report stream, every report archived raw."""
    out_dir = new_run_dir(spark, "stream_crash_log")
    path = table_path(root, "crash_reports")
    queries = [
        start_archive(stream_crash_reports(spark, path), f"{out_dir}/archive", f"{out_dir}/_checkpoints/archive"),
        start_crash_ingest(stream_crash_reports(spark, path), out_dir),
    ]
    _await(spark, queries)
    return current_table(spark, out_dir, "error_log", decode.CRASH_COLUMNS, CRASH_ORDER)


def _index_batch(good: DataFrame, out_dir: str, batch_id: int) -> None:
    """Post the words of a batch's rows, tagged with the version they index."""
    newest = latest(good, ["userid", "createdtime"], CRASH_ORDER)
    post = postings(newest).join(
        newest.select("userid", "createdtime", "msg_offset"), ["userid", "createdtime"]
    )
    write_batch_once(post, f"{out_dir}/postings", batch_id)


def live_postings_of(spark: SparkSession, out_dir: str) -> DataFrame:
    """Postings of the current versions only: stale versions' postings are skipped."""
    log = table_log(spark, out_dir, "error_log")
    post = read_log(spark, f"{out_dir}/postings")
    cur = latest(log, ["userid", "createdtime"], [*CRASH_ORDER, "batch"]).select(
        "userid", "createdtime", "msg_offset", "batch"
    )
    return post.join(cur, ["userid", "createdtime", "msg_offset", "batch"], "left_semi").select(
        "field", "term", "userid", "createdtime"
    )


def live_postings(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the crash-report stream while indexing each micro-batch; the live postings."""
    out_dir = new_run_dir(spark, "live_postings")
    _await(spark, [start_crash_ingest(stream_crash_reports(spark, table_path(root, "crash_reports")), out_dir, index=True)])
    return live_postings_of(spark, out_dir)


# Windowed counts.


def start_update_log(agg: DataFrame, out_dir: str, name: str, cadence: str | None = None, mode: str = "update") -> StreamingQuery:
    """Log every update of a streaming aggregation, or every row of another stream in append mode, per batch."""
    folder = f"{out_dir}/{name}"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, folder, batch_id)

    writer = agg.writeStream.outputMode(mode).foreachBatch(write)
    return _start(writer, f"{name}_{abs(hash(out_dir)) % 10**8}", f"{out_dir}/_checkpoints/{name}", cadence)


def latest_updates(spark: SparkSession, out_dir: str, name: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest logged value of each group."""
    return latest(read_compacted(spark, f"{out_dir}/{name}"), list(key), ["batch"]).select(*columns)


def first_crash_stream(reports: DataFrame) -> DataFrame:
    """The first arrival of each crash (userid, createdtime) with its 10 s bucket, 10 minute watermark.

    The lowest msg_offset decides, in whatever order a batch holds the reports.  State is kept
    per bucket, so a bucket that the watermark hasn't passed loses nothing.
    """
    crashes = decode.accepted(decode.decode_crash_reports(reports)).filter(F.col("errorcode") == "Crash")
    return (
        crashes.withWatermark("createdtime", WATERMARK)
        .groupBy(F.window("createdtime", "10 seconds").alias("w"), "userid", F.unix_micros("createdtime").alias("created_us"))
        .agg(F.min_by(F.struct("useragent", "doctype"), "msg_offset").alias("first"))
        .select("userid", "created_us", "first.useragent", "first.doctype", F.unix_millis("w.start").alias("bucket"))
    )


def start_crash_count(reports: DataFrame, out_dir: str, cadence: str | None = None) -> StreamingQuery:
    """Keep crash counts per (useragent, doctype, 10 s bucket) current below `out_dir`.

    Each batch logs the first arrivals it brought or changed, then counts the buckets they
    touch again from that log, as whole buckets, so no count is ever added to.  Buckets are
    pruned by the oldest one touched, and compaction leaves few files, so a batch reads little
    of the log.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, firsts = batch.sparkSession, f"{out_dir}/first_crashes"
        write_batch_once(batch, firsts, batch_id)
        log = read_compacted(spark, firsts).filter(F.col("batch") <= batch_id)
        touched = log.filter(F.col("batch") == batch_id).select("bucket").distinct()
        oldest = touched.agg(F.min("bucket")).first()[0]
        again = log.filter(F.col("bucket") >= F.lit(oldest)).join(touched, "bucket", "left_semi")
        counts = latest(again, ["userid", "created_us"], ["batch"]).groupBy("useragent", "doctype", "bucket")
        write_batch_once(counts.agg(F.count("*").cast("int").alias("crashcount")), f"{out_dir}/crash_count", batch_id)

    writer = first_crash_stream(reports).writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, f"crash_count_{abs(hash(out_dir)) % 10**8}", f"{out_dir}/_checkpoints/crash_count", cadence)


def newest_buckets(log: DataFrame) -> DataFrame:
    """The rows of each bucket as last counted."""
    newest = log.groupBy("bucket").agg(F.max("batch").alias("batch"))
    return log.join(newest, ["bucket", "batch"]).select(*log.columns)


def streamed_crash_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The crash counts that `start_crash_count` keeps: each bucket as last counted."""
    return newest_buckets(read_compacted(spark, f"{out_dir}/crash_count")).select(*crashlog.CRASH_COUNT_KEY, "crashcount")


def stream_crash_count(spark: SparkSession, root: str) -> DataFrame:
    """crash_count kept current from the crash-report stream."""
    out_dir = new_run_dir(spark, "stream_crash_count")
    _await(spark, [start_crash_count(stream_crash_reports(spark, table_path(root, "crash_reports")), out_dir)])
    return streamed_crash_counts(spark, out_dir)


WATERMARK_MS = 10 * 60 * 1000
CRASH_BUCKET_MS = 10_000
REPAIR_COLUMNS = ["useragent", "doctype", "bucket", "streamed_count", "repaired_count"]


def crash_rows(reports: DataFrame) -> DataFrame:
    """Accepted crash reports with errorcode 'Crash', with epoch-ms time and 10 s bucket."""
    ms = F.unix_millis("createdtime")
    return (
        decode.accepted(decode.decode_crash_reports(reports))
        .filter(F.col("errorcode") == "Crash")
        .withColumn("event_ms", ms)
        .withColumn("bucket", ms - F.pmod(ms, F.lit(CRASH_BUCKET_MS)))
    )


def late_crash_buckets(crashes: DataFrame, delay_ms: int = WATERMARK_MS) -> DataFrame:
    """Distinct buckets holding a crash that may have arrived after the watermark passed it."""
    return lateness.possibly_late(crashes, "event_ms", "msg_offset", delay_ms).select("bucket").distinct()


def exact_crash_counts(crashes: DataFrame) -> DataFrame:
    """What the crash-count stream would hold had it dropped nothing: first arrival per key, counted."""
    firsts = first_arrival(crashes, ["userid", "createdtime"], ["msg_offset"])
    return firsts.groupBy("useragent", "doctype", "bucket").agg(F.count("*").cast("int").alias("crashcount"))


CRASH_ROW_COLUMNS = ["msg_offset", "userid", "createdtime", "useragent", "doctype", "event_ms", "bucket"]


def repair_late_buckets(streamed: DataFrame, reports: DataFrame, table_dir: str, staging_dir: str) -> DataFrame:
    """Recount the buckets the stream may have cut short and report the rows that changed.

    `streamed` is the crash_count table as the stream left it; it becomes one
    version of the table at `table_dir` and the repaired table the next.  The
    reports are decoded once into a narrow staged table under `staging_dir`
    (without the stack traces), which both the search for late buckets and the
    recount read.  Only reports in late buckets are recounted: every row of a key
    falls in one bucket, because the key holds createdtime.  Returns one row per
    changed (useragent, doctype, bucket), with the counts before and after (NULL
    where absent).
    """
    spark = streamed.sparkSession
    write_version(streamed.select(*crashlog.CRASH_COUNT_KEY, "crashcount"), table_dir)
    crashes = spark.read.parquet(write_version(crash_rows(reports).select(*CRASH_ROW_COLUMNS), staging_dir))
    late = late_crash_buckets(crashes)
    recount = exact_crash_counts(crashes.join(late, "bucket", "left_semi"))
    before = read_versioned(spark, table_dir)
    after = spark.read.parquet(crashlog.write_counts(recount, table_dir, crashlog.CRASH_COUNT_KEY))
    key = [F.coalesce(F.col(f"b.{k}"), F.col(f"a.{k}")).alias(k) for k in crashlog.CRASH_COUNT_KEY]
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in crashlog.CRASH_COUNT_KEY]
    pairs = (
        before.join(late, "bucket", "left_semi").alias("b")
        .join(after.join(late, "bucket", "left_semi").alias("a"), cond, "full_outer")
    )
    return pairs.filter(~F.col("b.crashcount").eqNullSafe(F.col("a.crashcount"))).select(
        *key, F.col("b.crashcount").alias("streamed_count"), F.col("a.crashcount").alias("repaired_count")
    )


def crash_count_late_repair_into(spark: SparkSession, reports_path: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream crash counts from the report files at `reports_path`, then repair late buckets."""
    reports = stream_crash_reports(spark, reports_path, max_files_per_trigger)
    _await(spark, [start_crash_count(reports, out_dir)])
    streamed = streamed_crash_counts(spark, out_dir)
    raw = read_crash_reports(spark, reports_path)
    return repair_late_buckets(streamed, raw, f"{out_dir}/crash_count_table", f"{out_dir}/crash_rows").select(
        *REPAIR_COLUMNS
    )


def crash_count_late_repair(spark: SparkSession, root: str) -> DataFrame:
    """Crash counts from the stream, with buckets that received late reports recounted."""
    out_dir = new_run_dir(spark, "crash_count_late_repair")
    return crash_count_late_repair_into(spark, table_path(root, "crash_reports"), out_dir)


def login_count_stream(messages: DataFrame) -> DataFrame:
    """Streaming login attempts per (userid, 10 s bucket) with a 10 minute watermark."""
    logins = decode.accepted(decode.decode_logins(messages)).withColumn(
        "event_time", F.timestamp_millis("timestamp")
    )
    firsts = logins.withWatermark("event_time", WATERMARK).dropDuplicates(
        ["user_id", "day_offset", "timestamp", "event_time"]
    )
    return (
        firsts.groupBy(F.col("user_id").cast("string").alias("userid"), F.window("event_time", "10 seconds").alias("w"))
        .agg(F.count("*").cast("int").alias("logincount"))
        .select("userid", F.unix_millis(F.col("w.start")).alias("bucket"), "logincount")
    )


def stream_login_count(spark: SparkSession, root: str) -> DataFrame:
    """login_count kept current from the login message stream."""
    out_dir = new_run_dir(spark, "stream_login_count")
    msgs = stream_messages(spark, table_path(root, "broker_messages"), "login_msgs")
    _await(spark, [start_update_log(login_count_stream(msgs), out_dir, "login_count")])
    return latest_updates(spark, out_dir, "login_count", ["userid", "bucket"], ["userid", "bucket", "logincount"])


# A rating counts until the 10 minute watermark has passed the last 60 s window that holds it,
# which ends 50 s after the rating's own 10 s slice.
SLICE_WATERMARK = "10 minutes 50 seconds"


def rating_slice_stream(messages: DataFrame) -> DataFrame:
    """Streaming count and sum of ratings per movie and 10 s slice, of which the moving averages are made."""
    events = decode.accepted(decode.decode_ratings(messages)).select(
        "movie_id", "rating", F.timestamp_millis("timestamp").alias("event_time")
    )
    return slice_sums(events.withWatermark("event_time", SLICE_WATERMARK))


def stream_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie means over 60 s windows sliding by 10 s, kept current from the rating stream."""
    out_dir = new_run_dir(spark, "stream_moving_average")
    msgs = stream_messages(spark, table_path(root, "broker_messages"), "ratings")
    _await(spark, [start_update_log(rating_slice_stream(msgs), out_dir, "rating_slices")])
    slices = latest_updates(spark, out_dir, "rating_slices", ["movie_id", "slice_start"], ["movie_id", "slice_start", "ratings", "total"])
    return moving_average_of_slices(slices)


# Preview.

PREVIEW_ROWS = 20


def start_preview(messages: DataFrame, out_dir: str, rows: int = PREVIEW_ROWS, cadence: str | None = None) -> StreamingQuery:
    """Keep the first `rows` messages of every micro-batch, tagged with the batch id."""
    folder = f"{out_dir}/preview"

    def write(batch: DataFrame, batch_id: int) -> None:
        sample = batch.limit(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_batch_once(sample, folder, batch_id)

    return _start(messages.writeStream.foreachBatch(write), f"preview_{abs(hash(out_dir)) % 10**8}",
                  f"{out_dir}/_checkpoints/preview", cadence)


def stream_preview(spark: SparkSession, root: str) -> DataFrame:
    """A small preview of each micro-batch of raw messages."""
    out_dir = new_run_dir(spark, "stream_preview")
    msgs = stream_messages(spark, table_path(root, "broker_messages"), max_files_per_trigger=1)
    _await(spark, [start_preview(msgs, out_dir)])
    return read_log(spark, f"{out_dir}/preview").drop("batch")
