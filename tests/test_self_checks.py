"""Tests that the jobs' built-in validation checks detect incorrect output."""

from decimal import Decimal

import pytest

from tests.support import create_df
from watchmill.jobs.viewing_mart import ReferentialIntegrityError, Mart
from watchmill.operators.revenue import RevenueMismatchError, check_balance


def test_detects_one_cent_revenue_mismatch(spark):
    revenue_df = create_df(
        spark, "month string, revenue decimal(20,2)", [("2025-01", Decimal("7.98"))]
    )
    with pytest.raises(RevenueMismatchError, match="2025-01 is -1 cents"):
        check_balance(
            revenue_df, create_df(spark, "month string, fee bigint", [("2025-01", 799)])
        )


@pytest.mark.parametrize("keys", [[2], [1, 1]], ids=["no_row", "two_rows"])
def test_fact_must_match_exactly_one_dimension_row(spark, keys):
    facts_df = create_df(spark, "movie_key bigint, duration_watched bigint", [(1, 5)])
    with pytest.raises(ReferentialIntegrityError):
        Mart(
            facts_df, create_df(spark, "movie_key bigint", zip(keys))
        ).verified_totals()
