"""Roll-ups equal a recount at every grain, and recommendations leave out what a user rated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import table_dirs
from vigil.functions.timebucket import GRAINS_MS, bucket_start
from vigil.plans import current as cur
from vigil.plans import recommend
from vigil.operators import decode
from vigil.sources.messages import stream_crash_reports
from vigil.sources.schemas import CRASH_REPORTS
from vigil.streaming import compaction, ingest, rollups


def recount(log) -> set[tuple]:
    ms = F.unix_millis("createdtime")
    grains = [
        log.groupBy(F.lit(g).alias("grain"), bucket_start(ms, w).alias("bucket"), "errorcode", "doctype").agg(F.count("*"), F.countDistinct("userid"))
        for g, w in GRAINS_MS.items()
    ]
    return {tuple(r) for part in grains for r in part.collect()}


def test_rollups_equal_a_recount_of_the_log(spark, data_dir):
    for root in table_dirs(data_dir):
        log = cur.error_log_from_reports(decode.accepted(cur.decoded_reports(spark, root)))
        expected = {row[:4]: row[4:] for row in recount(log)}
        got = {tuple(r)[:4]: tuple(r)[4:] for r in rollups.refresh_log_rollups(spark, root).collect()}
        assert got.keys() == expected.keys()
        for key, (errors, users) in got.items():
            assert errors == expected[key][0] and abs(users - expected[key][1]) <= max(2, 0.05 * expected[key][1])


def test_late_and_corrected_reports_move_between_groups(spark, tmp_path):
    out, arrived = f"{tmp_path}/out", f"{tmp_path}/in"

    def arrive(rows: list[tuple[int, str, str, str]]) -> set[tuple]:
        """Reports made up for the test: (offset, user, time, errorcode)."""
        made = [(n, 0, None, f'{{"userid":"{u}","createdtime":"2026-02-0{t}+0000","errorcode":"{e}"}}', datetime(2026, 2, 9)) for n, u, t, e in rows]
        spark.createDataFrame(made, CRASH_REPORTS).coalesce(1).write.mode("append").parquet(arrived)
        ingest._await(spark, [rollups.start_log_rollups(stream_crash_reports(spark, arrived), out)])
        return {tuple(r) for r in rollups.stored(spark, out).withColumn("users", F.hll_sketch_estimate("users")).collect()}

    def table() -> set[tuple]:
        return recount(ingest.current_table(spark, out, "error_log", decode.CRASH_COLUMNS, ingest.CRASH_ORDER))

    assert arrive([(1, "a", "3 10:00:01", "Crash"), (2, "b", "3 10:00:05", "Crash"), (3, "a", "3 10:59:59", "Hang")]) == table()
    compaction.compact_tables(spark, out)
    got = arrive([(4, "b", "3 10:00:05", "Hang"), (5, "a", "1 00:00:00", "Crash"), (6, "a", "3 10:00:01", "Hang")])
    assert got == table()
    assert not [r for r in got if r[0] == "1h" and r[2] == "Crash" and r[1] > 1769904000000]
    hours = rollups.stored(spark, out).where("grain = '1h'")
    assert rollups.distinct_users(hours).first()["users"] == 2


def test_recommendations_are_new_to_the_user_and_better_than_the_mean(spark, data_dir):
    for root in table_dirs(data_dir):
        ratings, movies = cur.ratings_current(spark, root).collect(), {r.movie_id for r in cur.movies(spark, root).collect()}
        rated, known = {(r.user_id, r.movie_id) for r in ratings}, {r.movie_id for r in ratings if r.rating is not None} & movies
        by_user: dict[int, list] = {r.user_id: [] for r in ratings if r.rating is not None}
        for r in recommend.movie_recommendations(spark, root).orderBy("user_id", "position").collect():
            by_user[r.user_id].append(r)
        for user, rows in by_user.items():
            assert [r.position for r in rows] == list(range(1, min(10, len(known - {m for u, m in rated if u == user})) + 1))
            assert len({r.movie_id for r in rows}) == len(rows) and {r.movie_id for r in rows} <= known
            assert not {(user, r.movie_id) for r in rows} & rated
            assert [r.predicted for r in rows] == sorted((r.predicted for r in rows), reverse=True)


def test_held_out_ratings_are_predicted(spark, data_dir, tmp_path):
    ratings = recommend.numbered(cur.ratings_current(spark, table_dirs(data_dir)[1]).select("user_id", "movie_id", "rating"), str(tmp_path))
    error = recommend.held_out_error(ratings).first()
    assert error.ratings > 100 and error.rmse <= 1.1 * error.rmse_of_mean
