"""Value-level tests for the column functions that parse raw text. The malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_lines_df, collect_rows
from watchmill.functions import log_fields, numbers, times
from watchmill.session import session_settings

# Maps each parser to ({input: expected value}, [inputs expected to return null]).
CASES = {
    numbers.strict_long: (
        {
            "7": 7,
            "+7": 7,
            "-007": -7,
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808": -(2**63),
        },
        [
            "",
            "+",
            " 7",
            "7 ",
            "7\n",
            "\t7",
            "7.0",
            "1e3",
            "7L",
            "0x7",
            "--7",
            "1 2",
            "٧",
            "9223372036854775808",
        ],
    ),
    numbers.price_as_double: (
        {
            "$7.99": 7.99,
            "7.99$": 7.99,
            "$$7.995": 7.995,
            " $ 7 \t": 7.0,
            "-$.5": -0.5,
            "1$2.": 12.0,
            "1E2": 100.0,
        },
        ["", "$", "free", "$7,99", "€7.99", "- 7", "7.9.9", "\u00a07"],
    ),
    numbers.price_as_decimal: (
        {
            "$7.995": Decimal("8.00"),
            "-$1.005": Decimal("-1.01"),
            "2.674999": Decimal("2.67"),
            "5e-3": Decimal("0.01"),
        },
        ["free", "1e30"],
    ),
    times.logged_time: (
        {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        },
        [
            "2025-02-29 10:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 23:59:60",
            "2025-01-01 7:00:00",
            "2025-01-01T07:00:00",
            "2025-01-01 07:00:00\n",
            "2025-01-01 07:00:00.5",
            "0000-00-00 00:00:00",
            "2025-01-01",
            "",
        ],
    ),
    times.logged_second: ({"1970-01-01 00:00:00": 0, "1969-12-31 23:59:59": -1}, []),
    times.lenient_year: (
        {
            "2025": 2025,
            "2025-3": 2025,
            " 2025-3-9 ": 2025,
            "2025-03-09T99": 2025,
            "2024-02-29 25:00:00": 2024,
        },
        [
            "",
            "2025-02-30 10:00:00",
            "2025-03 10:00",
            "09/03/2025",
            "1767088800",
            "25-03-09",
            "2025-03-09x",
        ],
    ),
    log_fields.level: (
        {"[INFO] a b": "INFO", "[INFO][relay] a": "INFOrelay", "[ERROR]:": "ERROR:"},
        [],
    ),
    log_fields.message: (
        {"[INFO] a b": "a b", "[INFO]  a": " a", "[INFO] ": ""},
        ["[INFO]", "[INFO]\ta"],
    ),
    log_fields.is_error: (
        {"[ERROR]": True, "[ERROR]] a": True, "[ERROR]: a": False, "ERROR a": False},
        [],
    ),
    log_fields.error_code: (
        {
            "t|Code:500|Code:504": "500",
            "Code:Code:5,0": "5,0",
            "t|Code:|": "",
            "t|Code: 503": " 503",
            "t|Msg:Code:502": "UNKNOWN",
            "t|code:503": "UNKNOWN",
            None: "UNKNOWN",
        },
        [],
    ),
    log_fields.user_id: (
        {"t|Code:1|User:+08": 8},
        ["t|User:x|User:2", "t|User:User:2", "t|2"],
    ),
    log_fields.mentions_503: (
        {"t|User:15031": True, "t|Code:50|3": False, None: False},
        [],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parser_returns_expected_values(spark, reader, ansi):
    valid_cases, invalid_inputs = CASES[reader]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(
                collect_rows(
                    create_lines_df(spark, *expected).select(
                        "line", reader(col("line"))
                    )
                )
            )
            == expected
        )


def test_floor_div_is_exact_and_rounds_down(spark):
    values = [-61, -60, -1, 0, 59, 2**63 - 1]
    quotients = (
        spark.range(1)
        .select(*(numbers.floor_div(lit(value), 60) for value in values))
        .first()
    )
    assert list(quotients) == [value // 60 for value in values]
