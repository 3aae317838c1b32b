"""Tests for the cleansing rules, using hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smelthouse.functions.dates import int_to_date, null_if_future
from smelthouse.functions.faults import broken_measures, int_date_violation
from smelthouse.functions.money import repair_amount, repair_price
from smelthouse.functions.text import decode, match_key, padded_side, prefer
from smelthouse.plans import silver
from tests.support import settings


@pytest.fixture
def check(spark):
    """Return a helper asserting that a rule maps each key of ``cases`` (a value or tuple) to its expected result."""

    def assert_rule(rule, dtype: str, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = spark.createDataFrame(
            inputs, ", ".join(f"c{i} {dtype}" for i in range(len(inputs[0])))
        )
        results = [
            value for (value,) in df.select(rule(*map(F.col, df.columns))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_rule


def test_keys_ignore_case_and_trailing_spaces_only(check):
    check(
        match_key,
        "string",
        {"ab  ": "AB", " ab": " AB", "ab\t": "AB\t", "ö ": "Ö ", None: None},
    )


def test_crm_codes_are_single_letters(check):
    marital_cases = {
        " m ": "Married",
        "S": "Single",
        "X": "n/a",
        "": "n/a",
        None: "n/a",
        "Married": "n/a",
    }
    check(lambda code: decode(code, silver.MARITAL_STATUSES), "string", marital_cases)
    check(
        lambda code: decode(code, silver.CRM_GENDERS),
        "string",
        {" f": "Female", "Male": "n/a", "\tF": "n/a"},
    )
    check(
        lambda code: decode(code, silver.PRODUCT_LINES),
        "string",
        {"S ": "Other Sales", "t": "Touring"},
    )


def test_erp_gender_accepts_codes_and_full_words(check):
    check(
        silver.erp_gender,
        "string",
        {" f": "Female", "Male": "Male", "FEMALE ": "Female", " ": "n/a"},
    )


def test_unknown_countries_keep_their_spelling(check):
    cases = {
        "de": "Germany",
        " USA ": "United States",
        "  ": "n/a",
        None: "n/a",
        " méxico": "méxico",
    }
    check(silver.country_name, "string", cases)


def test_product_keys_are_split_by_position(check):
    cases = {
        "AB-CD-EF-12": ("AB_CD", "EF-12"),
        "AB-CDxEF ": ("AB_CD", "EF "),
        "AB": ("AB", ""),
        None: (None, None),
    }
    check(lambda key: F.struct(*silver.split_product_key(key)), "string", cases)


def test_erp_ids_are_normalized_to_customer_numbers(check):
    prefix_cases = {
        "NASKD1": "KD1",
        "nasKD1": "KD1",
        "NASNAS1": "NAS1",
        "XNAS1": "XNAS1",
        " NAS1": " NAS1",
        "NAS": "",
    }
    check(silver.demographics_id, "string", prefix_cases)
    check(
        silver.location_id, "string", {"KD-00-1": "KD001", "KD–1": "KD–1", None: None}
    )


def test_prefer_falls_back_only_when_primary_value_is_missing(check):
    cases = {
        ("Male", "Female"): "Male",
        ("n/a", "Female"): "Female",
        ("n/a", None): "n/a",
        (None, "Male"): "Male",
    }
    check(prefer, "string", cases)


def test_padded_side_detects_leading_and_trailing_spaces(check):
    cases = {
        " a": "leading",
        "a ": "trailing",
        " ": "both",
        "a b": None,
        "\ta": None,
        "": None,
        None: None,
    }
    check(padded_side, "string", cases)


def test_only_future_dates_are_set_to_null(check):
    today = date(2025, 1, 1)
    past_date = date(1920, 5, 5)
    check(
        lambda value: null_if_future(value, today),
        "date",
        {today: today, past_date: past_date, date(2025, 1, 2): None},
    )


def test_int_to_date_matches_python_date(check):
    def parse_date(number: int) -> date | None:
        try:
            return date(number // 10_000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    years = (1000, 1900, 2000, 2023, 2024, 9999)
    numbers = [
        year * 10_000 + month * 100 + day
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    invalid_cases = dict.fromkeys(
        [0, None, 2023011, 9990101, -2023011, -20230101, 120230101, 2**31 - 1, -(2**31)]
    )
    check(
        int_to_date,
        "int",
        {number: parse_date(number) for number in numbers} | invalid_cases,
    )


@pytest.mark.parametrize("number", [20230231, -2023011])
def test_strict_int_to_date_raises_on_invalid_eight_character_values(check, number):
    with pytest.raises(PySparkException, match=f"{number} is not a yyyyMMdd date"):
        check(lambda value: int_to_date(value, strict=True), "int", {number: None})


def test_strict_int_to_date_returns_null_for_wrong_length_values(check):
    cases = {
        0: None,
        None: None,
        2023011: None,
        -20230101: None,
        20240229: date(2024, 2, 29),
    }
    check(lambda value: int_to_date(value, strict=True), "int", cases)


def test_int_date_violation_reports_first_failed_check(check):
    cases = {
        None: None,
        20000101: None,
        20500101: None,
        -20230101: "not_positive",
        2023011: "wrong_length",
        19990231: "out_of_range",
        20500102: "out_of_range",
        20230231: "not_a_date",
    }
    check(
        lambda value: int_date_violation(value, date(2000, 1, 1), date(2050, 1, 1)),
        "int",
        cases,
    )


def test_amount_and_price_repairs_both_use_raw_values(check):
    cases = {
        (50, 2, 25): (50, 25),
        (None, 2, 25): (50, 25),
        (-50, 2, 25): (50, 25),
        (60, 2, 25): (50, 25),
        (50, 2, -25): (50, 25),
        (7, 2, None): (7, 3),
        (-7, 2, None): (None, -3),
        (50, 2, 0): (0, 25),
        (60, 2, -25): (50, 30),
        (None, 2, -25): (50, None),
        (50, 0, None): (50, None),
        (50, 0, 25): (0, 25),
        (50, None, 25): (50, 25),
        (None, 2, None): (None, None),
        (50, -2, 25): (-50, 25),
        (5, 0, -(2**31)): (0, None),
    }
    check(lambda *raw: F.struct(repair_amount(*raw), repair_price(*raw)), "int", cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("rule", "line"),
    [(repair_amount, (1, 2**16, 2**15)), (repair_price, (-(2**31), -1, 0))],
)
def test_repair_raises_on_int32_overflow(spark, check, ansi, rule, line):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="32 bits"
    ):
        check(rule, "int", {line: None})


def test_measures_are_validated_without_overflow(check):
    cases = {
        (50, 2, 25): False,
        (50, -2, -25): True,
        (0, 2**16, 2**16): True,
        (None, 1, 1): True,
        (5, 1, 6): True,
    }
    check(broken_measures, "int", cases)


def test_load_time_ignores_session_time_zone(spark):
    load_time = datetime(2025, 3, 9, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            silver.with_load_time(spark.range(1), load_time).first().dwh_create_date
            == load_time
        )
