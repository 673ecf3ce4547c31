"""Tests for scans, shuffles and broadcasts in the physical plans of the core queries."""

import re

import pytest

from tests.support import get_physical_plan
from watchmill.plans.index import QUERIES


@pytest.fixture
def plan(spark, small_tables):
    return lambda name: get_physical_plan(QUERIES[name](spark, small_tables))


def test_parsing_avoids_shuffle_and_pushes_down_filters(plan):
    physical_plan = plan("plays_parse")
    assert "Exchange" not in physical_plan
    assert "StringStartsWith(line,[INFO])" in physical_plan
    assert "file_date" not in physical_plan


def test_filters_do_not_reparse_lines(plan):
    assert not [
        node
        for node in plan("plays_parse").splitlines()
        if "Filter " in node and "split(" in node
    ]


def test_small_catalogue_is_broadcast_without_shuffling_plays(plan):
    physical_plan = plan("enriched_plays")
    assert "BroadcastHashJoin" in physical_plan
    assert "Exchange hashpartitioning" not in physical_plan


@pytest.mark.parametrize(
    "name", ["play_gaps", "binge_count_by_user", "overlapping_plays_by_user"]
)
def test_lags_and_per_user_count_share_one_shuffle(plan, name):
    nodes = re.findall(r"\b(Exchange|Window|Sort) ", plan(name))
    assert nodes == ["Window", "Sort", "Exchange"]


def test_top_genres_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("top_genres")


def test_unused_columns_are_pruned(plan):
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan("genre_monthly_trend"))
    assert sorted(read_schemas) == [
        "id:bigint,genres:string",
        "movie_id:bigint,duration_watched:bigint,start_time:string",
    ]
