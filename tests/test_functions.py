"""Tests for text normalization, safe casts and keys. The malformed values are synthetic."""

import itertools
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from deedmart.functions import conversions, keys, measures, text
from deedmart.runtime import create_literal_df


@pytest.fixture
def evaluate(spark):
    """Provide a helper that maps each input string to the result of a SQL expression over ``x``."""

    def evaluate_expression(expression, values):
        df = create_literal_df(
            spark, [{"x": value} for value in values], {"x": "string"}
        )
        return dict(df.selectExpr("x", expression).collect())

    return evaluate_expression


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            text.fold,
            {
                None: None,
                "  ": "",
                " côte ": "CÔTE",
                "\ta\xa0": "\tA\xa0",
                "a  b": "A  B",
            },
        ),
        (text.fold_filled, {None: None, " ": None, " a": "A", "\t": "\t"}),
        (
            text.optional_label,
            {None: "NOT SPECIFIED", " ": "NOT SPECIFIED", "na ": "NA"},
        ),
        (
            text.rooms_label,
            {None: "NOT APPLICABLE", " na": "DATA NOT CAPTURED", "n/a": "N/A"},
        ),
        (
            text.parking_label,
            {"": "NOT APPLICABLE", "n/a": "DATA NOT CAPTURED", "p-1 ": "P-1"},
        ),
        (
            text.proper_case,
            {
                "OFF-PLAN": "Off-Plan",
                "1 B/R": "1 B/R",
                " CÔTE D'OR Ⅳ": " Côte D'Or Ⅳ",
                "": "",
            },
        ),
    ],
)
def test_text_normalization_rules(evaluate, rule, expected):
    assert evaluate(rule("x"), expected) == expected


def test_to_timestamp_accepts_only_valid_times_in_exact_format(evaluate):
    # The second is in the session time zone's DST gap; the third is in the Julian-Gregorian gap.
    valid = ["2024-02-29 23:59:59", "2026-03-08 02:30:00", "1582-10-10 00:00:00"]
    invalid = [
        "2026-02-29 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 23:59:60",
        "2026-01-01",
    ]
    invalid += [
        "2026-1-01 00:00:00",
        "2026-01-01T00:00:00",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    invalid += [
        " 2026-01-01 00:00:00",
        "2026-01-01 00:00:00\n",
        "2026-01-01 00:00:00.5",
    ]

    assert evaluate(conversions.to_timestamp("x"), valid + invalid) == {
        **{value: datetime.fromisoformat(value) for value in valid},
        **dict.fromkeys(invalid),
    }


def generate_numeric_strings() -> list[str]:
    signs = ["", "-", " +", "+-", "\t"]
    digits = ["0", "0.0", "12", "12.", ".5", "12.50", "12.495", "1200"]
    digits += ["", ".", "1,250", "\N{ARABIC-INDIC DIGIT THREE}", "NaN"]
    digits += [
        "9" * 16 + ".995",
        "9" * 38,
        "9" * 38 + ".5",
        "0" * 60 + "7",
        "1." + "0" * 60 + "1",
    ]
    exponents = [
        "",
        " ",
        "e",
        "e0",
        "E1 ",
        "e-1",
        "e-2",
        "e-3",
        "e+036",
        "e99",
        "e-400",
        "\n",
        "d",
    ]
    return ["".join(parts) for parts in itertools.product(signs, digits, exponents)]


def parse_expected_decimal(
    raw_value: str, precision: int, scale: int
) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", raw_value
    ):
        return None
    with localcontext(prec=500):
        rounded = Decimal(raw_value).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return rounded if abs(rounded) < 10 ** (precision - scale) else None


@pytest.mark.parametrize(("precision", "scale"), [(38, 0), (18, 2)])
def test_to_number_matches_exact_decimal_arithmetic(evaluate, precision, scale):
    cast_expr = conversions.to_number("x", f"decimal({precision},{scale})")
    actual = evaluate(cast_expr, generate_numeric_strings())
    assert actual == {
        value: parse_expected_decimal(value, precision, scale)
        for value in generate_numeric_strings()
    }


def test_extreme_exponents_do_not_raise_or_hang(evaluate):
    expected = {
        "1e-999999999": 0,
        "0e99999999999": 0,
        "1e2147483647": None,
        "1e99999999999": None,
    }
    assert evaluate(conversions.to_number("x"), expected) == expected


def test_is_fractional_handles_inputs_of_any_length(evaluate):
    valid = [
        value
        for value in generate_numeric_strings()
        if parse_expected_decimal(value, 38, 0) is not None
    ]
    expected = {
        value: Decimal(value) != parse_expected_decimal(value, 38, 0) for value in valid
    }
    assert evaluate(conversions.is_fractional("x"), valid) == expected


@pytest.mark.parametrize("key", [keys.surrogate_key, keys.fingerprint])
def test_keys_distinguish_nulls_empty_strings_and_field_boundaries(spark, key):
    edge_cases = [None, "", "a", "aa", "|", "||", "|0", "|,", ",", "0", "a|", "|,a"]
    records = [
        dict(zip("abc", values)) for values in itertools.product(edge_cases, repeat=3)
    ]
    df = create_literal_df(spark, records, dict.fromkeys("abc", "string"))
    assert df.selectExpr(f"count(DISTINCT {key('abc')})").first()[0] == len(records)


def test_key_hashes_stay_compatible_with_existing_warehouses(spark):
    values = ["'A|B'", "cast(NULL AS string)", "''"]
    row = spark.sql(
        f"SELECT {keys.surrogate_key(values)}, {keys.fingerprint(values)}"
    ).first()
    assert tuple(row) == (6886055556443398130, "5cd93511c305cb22af4c98453c5f5ac8")


def test_percentages_round_half_up(spark):
    cases = {(1, 800): "0.13", (1, 3): "33.33", (29, 20000): "0.15", (5, 5): "100.00"}
    columns = [
        measures.percentage(f"{numerator}L", f"{denominator}L")
        for numerator, denominator in [*cases, (0, 0)]
    ]
    assert list(spark.sql(f"SELECT {', '.join(columns)}").first()) == [
        *map(Decimal, cases.values()),
        None,
    ]
