"""Recurring problems, crash incidents and similar movies on small logs made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from vigil.plans import problems, similar

START = datetime(2026, 2, 3)


def log(spark, rows: list[tuple]):
    """Crash-log rows (minute, doctype, userid); each gets a second of its own."""
    made = [(u, START + timedelta(minutes=m, milliseconds=i), d, "Crash") for i, (m, d, u) in enumerate(rows)]
    return spark.createDataFrame(made, "userid string, createdtime timestamp, doctype string, errorcode string")


def test_incidents_chain_unusual_minutes_and_count_those_between(spark):
    rows = [(0, None, f"u{i % 3}") for i in range(12)] + [(3, None, "quiet")] + [(5, None, "u9")] * 20
    rows += [(11, None, "later")] * 10 + [(5, "word", "u1")] * 9
    found = problems.incidents(log(spark, rows), times_usual=1).orderBy("start_ms").collect()
    assert [(r.doctype, r.crashes, r.users, r.peak, r.end_ms - r.start_ms) for r in found] == [
        (None, 33, 5, 20, 6 * 60_000),
        (None, 10, 1, 10, 60_000),
    ]


def test_a_busy_day_before_makes_a_minute_usual(spark):
    steady = [(m, "word", "u") for m in range(1440) for _ in range(2)]
    assert problems.incidents(log(spark, steady + [(1440, "word", "u")] * 10)).count() == 0
    assert problems.incidents(log(spark, steady + [(1440, "word", "u")] * 11)).count() == 1
    assert problems.incidents(log(spark, [])).count() == 0


def test_problems_ignore_numbers_padding_and_line_ends(spark):
    texts = [
        "Disk 12 full\n  at save(x.js:10)\n  at main", "\tDisk 7 full \r\nnote\r\n at save(x.js:99)", "Disk 7 full\rat save(x.js:1)",
        "Disk full", "", "at start", None, None,
    ]
    agents = ["b", "a", None, None, "x", "x", "z", "y"]
    rows = [(f"u{i % 2}", START + timedelta(seconds=i), agents[i], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "userid string, createdtime timestamp, useragent string, errorstring string")
    message, place = problems.problem_of(df.errorstring)
    got = {(r.message, r.place): (r.errors, r.users, r.useragent) for r in problems.grouped_problems(df.withColumns({"message": message, "place": place})).collect()}
    assert got == {
        ("Disk # full", "at save(x.js:#)"): (3, 2, "a"),
        ("Disk full", None): (1, 1, None),
        ("", None): (1, 1, "x"),
        ("at start", None): (1, 1, "x"),
        (None, None): (2, 2, "y"),
    }


def test_a_user_who_rated_everything_is_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "PARTNERS", 3)
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(6) for m in range(20) if u == 0 or m % (u + 1) == 0]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    by_movie: dict[int, dict[int, float]] = {}
    for u, m, r in rows:
        by_movie.setdefault(m, {})[u] = r
    expected = set()
    for m, mine in by_movie.items():
        scored = []
        for other, theirs in by_movie.items():
            common = mine.keys() & theirs.keys()
            if other != m and len(common) >= 2:
                lengths = sum(r * r for r in mine.values()) * sum(r * r for r in theirs.values())
                scored.append((-round(sum(mine[u] * theirs[u] for u in common) / lengths**0.5, 9), other, len(common)))
        expected |= {(m, i + 1, other, n) for i, (_, other, n) in enumerate(sorted(scored)[:4])}
    got = similar.most_similar(ratings, top=4, min_common_users=2)
    assert {(r.movie_id, r.position, r.similar_id, r.common_users) for r in got.collect()} == expected


def test_pairs_of_movies_are_summed_where_they_are_made(spark, monkeypatch):
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(8) for m in range(12) if (u + m) % 3] + [(None, m, 5.0) for m in range(12)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    in_one_part = similar.most_similar(ratings, top=4, min_common_users=2).collect()
    monkeypatch.setattr(similar, "PAIRS", 20)
    in_many_parts = similar.most_similar(ratings, top=4, min_common_users=2)
    assert len(in_one_part) == 48 and set(in_many_parts.collect()) == set(in_one_part)
    # Lists of ratings are shuffled, not the pairs made of them.
    assert "hashpartitioning(low" not in in_many_parts._jdf.queryExecution().executedPlan().toString()
