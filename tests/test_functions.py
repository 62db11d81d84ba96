from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardvigil.functions import amounts, text, times


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a SQL expression builder on a single string value."""

    def evaluate(function, value):
        literal = "CAST(NULL AS string)" if value is None else text.quoted(value)
        return spark.sql(
            f"SELECT {function('value')} FROM VALUES ({literal}) AS given(value)"
        ).first()[0]

    return evaluate


@pytest.mark.parametrize(
    ("delivered", "cleaned", "number"),
    [
        ("1046,40", "1046.40", "1046.40"),
        ("-5,00", "5.00", "5.00"),
        ("1 234,5 RUB", "1234.5", "1234.50"),
        ("1e3", "13", "13.00"),
        ("5.", "5.", "5.00"),
        (",5", ".5", "0.50"),
        ("2,675", "2.675", "2.68"),
        ("٣7", "7", "7.00"),
        ("0" * 60 + "1.004" + "9" * 60, "0" * 60 + "1.004" + "9" * 60, "1.00"),
        ("9999999999999999,994", "9999999999999999.994", "9999999999999999.99"),
        ("9999999999999999,995", "9999999999999999.995", None),
        ("1.234,56", "1.234.56", None),
        (".", ".", None),
        ("abc", "", None),
        (None, None, None),
    ],
)
def test_amounts(apply, delivered, cleaned, number):
    assert apply(amounts.clean_amount, delivered) == cleaned
    assert apply(amounts.parse_amount, delivered) == (number and Decimal(number))


@pytest.mark.parametrize(
    ("function", "value", "expected"),
    [
        (text.card_key, "  1 2\t ", "1 2\t"),
        (text.file_name, "a/b/c.txt", "c.txt"),
        (str, "it's a \\, a \n and ${env:HOME}", "it's a \\, a \n and ${env:HOME}"),
        (lambda name: text.full_name("'a'", name, name), None, "a  "),
        (
            times.parse_iso_timestamp,
            "2024-03-10 02:30:00.25",
            datetime(2024, 3, 10, 2, 30, 0, 250_000),
        ),
        (times.parse_iso_timestamp, "2024-02-30 10:00:00", None),
        (times.parse_iso_timestamp, "2024-02-01 24:00:00", None),
        (times.parse_iso_timestamp, "2024-02-01 23:59:60", None),
        (times.parse_iso_timestamp, "2024-02-01T10:00:00", None),
        (times.parse_iso_timestamp, "2024-02-01 10:00:00.1234567", None),
        (times.parse_iso_timestamp, "2024-02-01 10:00:00\n", None),
        (times.parse_iso_date, "2024-2-1", None),
        (times.parse_day_first_date, "29022024", date(2024, 2, 29)),
        (times.parse_day_first_date, "29022023", None),
        (times.parse_day_first_date, "01010000", None),
        (times.parse_serial_date, "45351.99", date(2024, 2, 29)),
        (times.parse_serial_date, "4.5351E4", date(2024, 2, 29)),
        (times.parse_serial_date, "1e30", None),
        (times.parse_serial_date, "NaN", None),
    ],
)
def test_string_and_datetime_functions(apply, function, value, expected):
    assert apply(function, value) == expected


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime.max,
    ],
)
def test_microseconds_are_exact_and_ignore_daylight_saving(apply, moment):
    def parse_micros(value):
        return times.epoch_micros(times.parse_iso_timestamp(value))

    since_epoch = moment - datetime(1970, 1, 1)
    hour = timedelta(hours=1)
    assert apply(parse_micros, str(moment)) == times.to_micros(since_epoch)
    assert (
        apply(lambda value: times.time_bucket(parse_micros(value), hour), str(moment))
        == since_epoch // hour
    )
    assert apply(
        lambda value: f"string({times.from_epoch_micros(parse_micros(value))})",
        str(moment),
    ) == str(moment)
