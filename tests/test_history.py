"""Downloads at a moment, search sessions and keywords, against plain Python passes."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from conftest import rows

from folio.operators import history
from folio.operators.archives import archive_readability
from folio.plans import queries as q
from folio.sources.tables import SCHEMAS, read_table, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)


def table(spark, folder, name):
    return read_table(spark, table_path(folder, name), SCHEMAS[name])


def test_each_request_gets_the_download_of_its_moment(spark, folder):
    loaded = defaultdict(list)
    for r in archive_readability(table(spark, folder, "archives")).collect():
        if r["status"] is not None:
            loaded[r["url"].split("/")[-1].split(".")[0]].append((r["fetched_at"], r["fetch_id"], r["status"], r["usable"]))
    wanted = set()
    for r in table(spark, folder, "search_requests").collect():
        if r["kind"] == "book" and r["book_id"] is not None:
            at, fetch, status, usable = max((x for x in loaded[r["book_id"]] if x[0] <= r["requested_at"]), default=(None,) * 4)
            age = None if at is None else (r["requested_at"] - at).total_seconds()
            wanted.add((r["request_id"], r["book_id"], r["requested_at"], fetch, at, status, usable, age))
    got = rows(q.current_downloads_of_requested_books(spark, folder))
    assert len(got) == len(wanted) and set(got) == wanted
    assert {r[6] for r in got} >= {True, None}


def follow_ups(searches):
    visits, seen = defaultdict(list), set()
    for s in searches:
        if s["word"] is not None and s["search_id"] not in seen:
            seen.add(s["search_id"])
            visits[s["visitor_id"]].append((s["searched_at"], s["search_id"], s["word"].lower()))
    times, visitors, sessions = Counter(), defaultdict(set), Counter()
    for visitor, own in visits.items():
        start = last = None
        for at, _, term in sorted(own):
            if last is None or at - last[0] >= dt.timedelta(minutes=30):
                start = at
            elif last[1] != term:
                times[last[1], term] += 1
                visitors[last[1], term].add(visitor)
            sessions[visitor, start] += 1
            last = (at, term)
    total = Counter()
    for (term, _), n in times.items():
        total[term] += n
    return {(a, b, n, len(visitors[a, b]), n / total[a]) for (a, b), n in times.items()}, sessions


def test_follow_ups_and_sessions_match_a_plain_pass(spark, folder):
    searches = table(spark, folder, "visitor_searches")
    wanted, sessions = follow_ups(searches.collect())
    got = rows(q.searches_that_follow(spark, folder))
    assert len(got) == len(wanted) > 0 and set(got) == wanted
    stored = history.session_table(history.search_sessions(searches)).collect()
    assert {(r["visitor_id"], r["first_at"]): r["searches"] for r in stored} == sessions


def test_a_pause_of_exactly_thirty_minutes_ends_a_session_also_at_midnight(spark):
    # Made-up searches of two visitors around midnight.
    t = dt.datetime(2026, 3, 1, 23, 40)
    minutes = [(1, 0, "Owl"), (1, 29.99, "nest"), (1, 59.98, "nest"), (1, 89.98, "egg"), (2, 10, "owl"), (2, 10, "NEST"), (2, 3000, None)]
    data = [(i, v, t + dt.timedelta(minutes=m), w) for i, (v, m, w) in enumerate(minutes)]
    linked = history.search_sessions(spark.createDataFrame([*data, data[1]], SCHEMAS["visitor_searches"]))
    assert sorted(rows(history.follow_up_searches(linked))) == [("owl", "nest", 2, 2, 1.0)]
    assert sorted(r["searches"] for r in history.session_table(linked).collect()) == [1, 2, 3]


def test_nothing_known_before_the_first_row(spark):
    empty = spark.createDataFrame([], SCHEMAS["visitor_searches"])
    assert history.follow_up_searches(history.search_sessions(empty)).count() == 0
