"""Tests that log template mining recovers known templates. All messages are synthetic."""

from tests.support import create_lines_df, collect_rows, run_sql
from watchmill.operators.templates import mine_error_templates
from watchmill.plans.common_sql import LEVELS
from watchmill.plans.logs import error_message_templates


def count_errors_by_template(spark, *fields):
    templates_df = mine_error_templates(
        create_lines_df(spark, *(f"[ERROR] t|Code:500|{field}" for field in fields))
    )
    return dict(collect_rows(templates_df.select("template", "error_count")))


def test_numbers_ids_and_variable_tokens_become_wildcards(spark):
    fields = [
        f"Msg:no route to {city} after {n} ms"
        for n, city in enumerate(["Lima", "Oslo", "Pune", "Köln", "東京"])
    ]
    fields += [
        "Msg:token 0xBEEF expired",
        "Msg:token 9f86d081-884c expired",
        "Msg:sesión caducada",
        "Msg:",
        "Retry:1",
    ]
    assert count_errors_by_template(spark, *fields) == {
        "no route to <*> after <*> ms": 5,
        "token <*> expired": 2,
        "sesión caducada": 1,
    }


def test_two_causes_with_same_structure_are_not_merged_despite_skew(spark):
    assert count_errors_by_template(
        spark, *["Msg:disk is full"] * 500, "Msg:disk is missing"
    ) == {
        "disk is full": 500,
        "disk is missing": 1,
    }


def test_stack_trace_templates_ignore_depth_but_distinguish_last_frame(spark):
    def build_trace(depth, cause):
        return "Trace:" + " < ".join(
            [*(f"retry(Client:{n})" for n in range(depth)), cause]
        )

    assert count_errors_by_template(
        spark,
        build_trace(2, "timeout"),
        build_trace(3_000, "timeout"),
        build_trace(3_000, "refused"),
    ) == {
        "retry(Client:<*>) < timeout": 2,
        "retry(Client:<*>) < refused": 1,
    }


def test_long_message_is_not_truncated(spark):
    assert count_errors_by_template(spark, "Msg:" + "lost packet 17, " * 50_000) == {
        "lost packet <*>, " * 50_000: 1
    }


def test_every_log_message_is_counted_once(spark, medium_tables):
    sql = rf"WITH {LEVELS} SELECT count(*) FROM levels WHERE level = 'ERROR' AND regexp_matches(message, '\|Msg:[^|]')"
    templates_df = error_message_templates(spark, medium_tables).filter(
        "source = 'message'"
    )
    assert collect_rows(templates_df.groupBy().sum("error_count")) == collect_rows(
        run_sql(sql, medium_tables)
    )
