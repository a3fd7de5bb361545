"""A purge goes through the archive as seldom as it can, and still finds every banned rating."""

import pytest

from reelpulse import schemas
from reelpulse.functions.days import WINDOW_SECONDS
from reelpulse.jobs.upkeep import purge_users
from reelpulse.operators.summary import window_totals
from reelpulse.plans.workspace import Workspace
from reelpulse.session import session_settings
from tests.builders import as_multiset, ratings, table
from tests.work import make_synthetic_ratings, stages_run


@pytest.fixture
def archive(spark, tmp_path):
    return Workspace(spark, str(tmp_path)).append_table("archive", schemas.RATINGS)


@pytest.fixture
def served(spark, tmp_path):
    return Workspace(spark, str(tmp_path)).keyed_table("serving", schemas.WINDOW_TOTALS)


def make_users(spark, *names):
    return table(spark, "user_id string", [(name,) for name in names])


# One pass sums up and one rewrites. Without a broadcast, a third finds the busy users.
@pytest.mark.parametrize(("threshold", "passes"), [("10MB", 2), ("4KB", 3)])
def test_removed_and_remaining_ratings_are_summed_up_in_one_pass(
    spark, archive, served, threshold, passes
):
    archive.append(make_synthetic_ratings(spark, users=1000, each=10, movies=50))
    served.upsert(window_totals(archive.read()))
    settings = {"spark.sql.autoBroadcastJoinThreshold": threshold}
    with session_settings(spark, settings), stages_run(spark) as stages:
        purge_users(archive, served, make_users(spark, *map(str, range(400))))
    assert [stage.input_rows for stage in stages].count(10_000) == passes
    assert archive.read().count() == 6_000
    assert as_multiset(served.read()) == as_multiset(window_totals(archive.read()))


def test_nulls_repeats_and_stale_rows(spark, archive, served, without_broadcasts):
    rated = [
        (1, "bad", 1),
        (1, "bad", 1),
        (1, "bad", 2),
        (1, None, 1),
        (1, "", 55),
        (1, "bad ", 1),
    ]
    rated += [(2, "bad", 3), (2, "good", None), (3, "bad", None), (4, "good", 4)]
    archive.append(ratings(spark, [("1969-12-31", *row) for row in rated]))
    start = -WINDOW_SECONDS
    stale = [(start, movie, 9, 9, 9) for movie in range(1, 6)]
    served.upsert(table(spark, schemas.WINDOW_TOTALS, stale))
    assert as_multiset(
        purge_users(archive, served, make_users(spark, "bad", "bad", None))
    ) == as_multiset(
        [
            (start, 1, 3, 57, 2, 3, "corrected"),
            (start, 2, 1, None, 0, 1, "corrected"),
            (start, 3, 0, None, 0, 1, "deleted"),
            (start, 4, 9, 9, 9, 0, "kept"),
            (start, 5, 9, 9, 9, 0, "kept"),
        ]
    )
    assert archive.read().count() == 5


@pytest.mark.parametrize(
    ("time", "movie"),
    [(None, 1), ("1970-01-01", None), ("1970-01-01", 2), ("1971-01-01", 1)],
)
def test_a_rating_outside_the_served_rows_leaves_the_archive(
    spark, archive, served, time, movie
):
    sound = ratings(spark, [("1970-01-01", 1, "good", 5)])
    archive.append(sound.union(ratings(spark, [(time, movie, "bad", 1)])))
    served.upsert(window_totals(sound))
    assert as_multiset(purge_users(archive, served, make_users(spark, "bad"))) == {
        (0, 1, 1, 5, 1, 0, "kept"): 1
    }
    assert as_multiset(archive.read()) == as_multiset(sound)


def test_the_archive_is_purged_even_if_nothing_is_served(spark, archive, served):
    archive.append(ratings(spark, [("1970-01-01", 1, "bad", 1)]))
    assert not as_multiset(purge_users(archive, served, make_users(spark, "bad")))
    assert not as_multiset(archive.read())
