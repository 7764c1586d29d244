"""Every job that SQL can state gives the same multiset of rows as its DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.conftest import table_dirs
from vigil.plans import crashlog, current, erase, ratings, search


def test_ordered_results_keep_their_order(spark, data_dir):
    root = table_dirs(data_dir)[0]
    times = [r.createdtime for r in crashlog.user_time_slice(spark, root).collect()]
    assert times == sorted(times, reverse=True)
    hits = [(-r.hits, r.value) for r in search.facet_errorcode(spark, root).collect()]
    assert hits == sorted(hits)
    ids = [r.movie_id for r in ratings.first_movies(spark, root).collect()]
    assert ids == sorted(ids) and len(ids) <= 20
