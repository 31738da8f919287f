"""Test column functions on fixed cases and against plain Python on random inputs."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.odd_data import OTHER_TAX_ID, TAX_ID, make_time_row
from vendaval.functions import dates, exact, formats, numbers, regions, tax_id, text
from vendaval.runtime.session import create_local_dataframe


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def maps(request, spark, settings):
    """Yield a helper asserting that a function of column `odd.name` maps inputs to expected outputs."""

    def assert_mapping(column_fn, expected: dict, data_type: str = "string") -> None:
        input_df = create_local_dataframe(
            spark, enumerate(expected), f"i int, `odd.name` {data_type}"
        )
        actual = dict(
            input_df.repartition(2).select("i", column_fn("odd.name")).collect()
        )
        assert {value: actual[i] for i, value in enumerate(expected)} == expected

    with settings({"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def random_texts(tokens: list[str], count: int = 1500) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(count)]


def test_tidy_and_strip_handle_unicode_whitespace(maps):
    maps(
        text.tidy,
        {None: "", "": "", " a\t\n b\xa0\u2003c ": "a b c", "a\u200bb": "a\u200bb"},
    )
    maps(text.strip, {None: None, "\xa0 a  b\r\n": "a  b", " \t": ""})


def test_title_case_capitalizes_after_any_non_letter(maps):
    cases = {
        "d'uro bem-feito 24h": "D'Uro Bem-Feito 24H",
        "pa\u0303o": "Pa\u0303O",
        "": "",
    }
    samples = random_texts(["ab", "ÇÃ", "é", " ", "-", "3", "🌻", "S/a"])
    maps(text.title_case, {**cases, **{sample: sample.title() for sample in samples}})


def test_exported_timestamps_are_converted_to_utc(maps):
    expected = {
        "2024-01-01T10:00:00.999Z": datetime(2024, 1, 1, 10),
        " 2024-1-1 0:10+0530 ": datetime(2023, 12, 31, 18, 40),
        "2017-10-14T23:50:01-00:30": datetime(2017, 10, 15, 0, 20, 1),
        "2024-01-01T10:00": datetime(2024, 1, 1, 10),
        "5/1/24": datetime(2024, 1, 5),
    }
    invalid = [
        None,
        "",
        "2024-01-01Z",
        "2024-02-30T10:00Z",
        "2024-01-01T10:00+2500",
        "10:00:00Z",
    ]
    maps(dates.parse_utc_moment, {**expected, **dict.fromkeys(invalid)})


def test_date_of_key_accepts_only_valid_yyyymmdd_keys(maps):
    invalid = [None, 0, 2024, 9990101, 20230229, 20241301, -20240101, 120240101]
    maps(
        dates.date_of_key,
        {20240229: date(2024, 2, 29), **dict.fromkeys(invalid)},
        "long",
    )


def test_parse_number(maps):
    valid = {
        "3.0": 3.0,
        "5.": 5.0,
        ".5": 0.5,
        "1e1": 10.0,
        "\xa0-2 ": -2.0,
        "+1E-2": 0.01,
    }
    invalid = [
        None,
        "",
        "4,5",
        "2f",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1 2",
        ".",
        "٣",
        "9" * 400,
    ]
    maps(numbers.parse_number, {**valid, **dict.fromkeys(invalid), "5\n": 5.0})


def test_parse_amount(maps):
    def parse_in_python(value: str) -> float | None:
        stripped = re.sub(r"[R$\s]", "", value)
        try:
            amount = float(
                stripped.replace(".", "").replace(",", ".")
                if "," in stripped
                else stripped
            )
        except ValueError:
            return None
        return amount if abs(amount) < float("inf") else None

    cases = {
        "R$ 1.480,50": 1480.5,
        "-R$ 7,5": -7.5,
        "R$ 1.480": 1.48,
        "1,480.50": 1.4805,
    }
    invalid = dict.fromkeys([None, "2,345,678", "r$ 18", "40d", "NaN", "inf", "1e999"])
    samples = random_texts(
        ["R$", " ", "\xa0", "1", "480", "0", ".", ",", "-", "+", "e"]
    )
    maps(
        numbers.parse_amount,
        {**cases, **invalid, **{s: parse_in_python(s) for s in samples}},
    )


def test_unit_price_falls_back_to_amount(maps):
    expected = {4.0: 2.5, 0.5: 20.0, 0.0: 10.0, -1.0: 10.0, None: 10.0}
    maps(lambda quantity: numbers.unit_price(F.lit(10.0), quantity), expected, "double")


def test_timestamp_parsing_accepts_only_supported_formats(maps):
    cases = {
        "5/1/2025": datetime(2025, 1, 5),
        "2017-10-15": datetime(2017, 10, 15),
        "1/1/68": datetime(2068, 1, 1),
        "1/1/69": datetime(1969, 1, 1),
        "\xa02024-1-5\t 3:4:5\n": datetime(2024, 1, 5, 3, 4, 5),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "31/04/2024",
        "5-1-24",
        "2024-01-05T01:02:03",
        "2024-01-05 01:02",
    ]
    invalid += [
        "2024-01-05 24:00:00",
        "2024-01-05 1:1:60",
        "0000-01-01",
        "1/1/0000",
        "2024-1/5",
    ]
    invalid += ["2024", "20240105", "2024/01/05 01:02:03", "2024-01-05 01:02:03Z"]
    maps(dates.parse_moment, {**cases, **dict.fromkeys(invalid)})


def test_parse_date_matches_python_on_random_dates(maps):
    rng, expected = random.Random(3), {}
    for _ in range(1500):
        y = rng.randint(1000, 9999)
        m = rng.randint(0, 13)
        d = rng.randint(0, 32)
        template = rng.choice(
            ["{y}-{m}-{d}", "{y}/{m:02}/{d}", "{d:02}/{m}/{y}", "{d}-{m:02}-{y}"]
        )
        try:
            expected_date = date(y, m, d)
        except ValueError:
            expected_date = None
        expected[template.format(y=y, m=m, d=d)] = expected_date
    maps(dates.parse_date, expected)


def test_allow_t_accepts_iso_time_separator(maps):
    expected = {
        "2024-1-5T3:4:5": datetime(2024, 1, 5, 3, 4, 5),
        "2024-1-5 T3:4:5": None,
    }
    maps(lambda column: dates.parse_moment(column, allow_t=True), expected)


def test_calendar_columns(maps):
    days = [
        date.fromordinal(date(2023, 12, 25).toordinal() + 5 * step)
        for step in range(80)
    ]
    expected = {day: make_time_row(day) for day in days}
    maps(
        lambda column: F.struct(*dates.calendar_columns(column).values()),
        expected,
        "date",
    )


def test_tax_id_normalization_and_validation(maps):
    maps(
        tax_id.tax_id_digits,
        {None: "", "isento": "", "0.1/2-٣": "012", TAX_ID + "55": TAX_ID},
    )
    valid = [TAX_ID, OTHER_TAX_ID, "36.181.126/9442-79", f"x{TAX_ID}99"]
    invalid = [None, "", TAX_ID[:-1], "0" * 14, "7" * 14]
    maps(
        tax_id.is_valid_tax_id,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_tax_id_base_has_exactly_one_valid_check_digit_pair(maps):
    def append_check_digits(digits: str) -> str:
        for weights in tax_id.CHECK_WEIGHTS:
            remainder = (
                sum(weight * int(digit) for weight, digit in zip(weights, digits)) % 11
            )
            digits += str(0 if remainder < 2 else 11 - remainder)
        return digits

    bases = [f"{random.Random(seed).randrange(10**12):012}" for seed in range(40)]
    candidates = [f"{base}{suffix:02}" for base in bases for suffix in range(100)]
    maps(
        tax_id.is_valid_tax_id,
        {value: value == append_check_digits(value[:12]) for value in candidates},
    )


def test_state_region(maps):
    expected = {" se\t": "NE", "SP": "SE", "rs": "S", "DF": "CO", "TO": "N"}
    maps(
        regions.state_region, {**expected, **dict.fromkeys([None, "", "XX"], "OUTROS")}
    )


def test_brazilian_formats_match_python_rounding(maps):
    separator_map = str.maketrans(",.", ".,")
    rng = random.Random(5)
    values = [
        round(rng.uniform(-5, 5) * 10 ** rng.randint(0, 7), 3) for _ in range(1500)
    ]
    values += [2.675, 0.125, 0.005, -0.001]
    expected = {
        value: "R$ " + f"{value:,.2f}".translate(separator_map) for value in values
    }
    maps(formats.format_currency, {**expected, None: "—"}, "double")
    maps(
        formats.format_integer,
        {12480.9: "12.480", -1000.0: "-1.000", None: "—"},
        "double",
    )


def test_short_currency_selects_unit_before_rounding(maps):
    expected = {
        3_400_000.0: "R$ 3,4 mi",
        1_250_000.0: "R$ 1,2 mi",
        2_500_000_000.0: "R$ 2500,0 mi",
        999_700.0: "R$ 1000 mil",
        2_500.0: "R$ 2 mil",
        999.5: "R$ 1000",
        0.5: "R$ 0",
        -12_345.0: "R$ -12345",
        None: "—",
    }
    maps(formats.format_short_currency, expected, "double")


def test_exact_totals_match_decimal_arithmetic(spark):
    rng = random.Random(11)
    groups = [
        [
            round(rng.uniform(-50, 500), rng.choice([2, 3, 6]))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(3000)
    ]
    groups += [[1.005], [-1.005], [0.01, 0.0], [0.1] * 10, [0.0000004] * 3, [0.0049995]]
    groups += [
        [0.014999, 0.0, 0.0],
        [5e9 + 0.125],
        [2.0**80, -(2.0**80), 0.25],
        [9e15] * 2000,
    ]
    groups += [[1e30, 0.5], [-3e45]]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    totals = (
        create_local_dataframe(spark, [*rows, (-1, None)], "key int, x double")
        .repartition(3)
        .groupBy("key")
        .agg(
            *(F.expr(sql).alias(name) for name, sql in exact.exact_totals("x").items())
        )
        .select(
            "key",
            F.array(F.expr(exact.rounded_total("x")), F.expr(exact.rounded_mean("x"))),
        )
    )

    def round_half_up(value: Decimal, precision: str) -> Decimal:
        return value.quantize(Decimal(precision), ROUND_HALF_UP)

    expected = {-1: [None, None]}
    with localcontext() as context:
        context.prec = 60
        for key, values in enumerate(groups):
            total = sum(round_half_up(Decimal(repr(value)), "1e-6") for value in values)
            expected[key] = [
                float(round_half_up(x, "0.01")) for x in (total, total / len(values))
            ]
    assert dict(totals.collect()) == expected
