import json
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from appmarts.functions import dates
from appmarts.functions.events import get_event_param
from appmarts.functions.json_text import (
    parse_finite_double,
    parse_json_records,
    get_json_scalar,
)
from appmarts.sources.inputs import read_input
from tests.support.rows import entry, event, micros


def evaluate(spark, expression, values, data_type=None):
    """Evaluate the expression against a column ``x`` of the given values and return the results."""
    df = spark.createDataFrame(pa.table({"x": values}), data_type and f"x {data_type}")
    return df.select(expression).toArrow()[0].to_pylist()


def scalar_in_python(value, key):
    field_value = value.get(key) if isinstance(value, dict) else None
    if isinstance(field_value, bool):
        return json.dumps(field_value)
    return field_value if isinstance(field_value, str) else None


def parse_in_python(text):
    try:
        return json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None


# Strategies for synthetic JSON, both valid and deliberately malformed.
NUMBERS = st.integers(-9, 9) | st.floats(allow_nan=False, allow_infinity=False)
SCALARS = st.none() | st.booleans() | NUMBERS | st.text('a1.{["\\я ', max_size=3)
KEYS = st.sampled_from(["a", "b", "value", "corrupt"])
OBJECTS = st.dictionaries(
    KEYS, SCALARS | st.lists(SCALARS, max_size=1) | st.just({"a": 1})
)
DOCUMENTS = (st.lists(OBJECTS | SCALARS | st.just([]), max_size=3) | OBJECTS).map(
    json.dumps
)
TRAILING_TEXTS = [
    " ",
    "x",
    "]",
    "}",
    "]}",
    ",[]",
    ',"b":1',
    ",null]} junk",
    '],"":[1',
    ']},"b":{"":[1',
]
TEXTS = st.one_of(
    DOCUMENTS,
    st.builds(
        lambda text, drop_count: text[:-drop_count], DOCUMENTS, st.integers(1, 6)
    ),
    st.builds(str.__add__, DOCUMENTS, st.sampled_from(TRAILING_TEXTS)),
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(TEXTS, min_size=60, max_size=60))
def test_json_parsing_matches_strict_parser(spark, texts):
    parsed_col = F.struct(
        parse_json_records("x", ["a", "b"]).alias("many"),
        get_json_scalar("x", "a").alias("one"),
    )
    for text, actual in zip(texts, evaluate(spark, parsed_col, texts), strict=True):
        value = parse_in_python(text)
        records = None
        if isinstance(value, list):
            records = [
                {key: scalar_in_python(item, key) for key in "ab"} for item in value
            ]
        assert actual == {"many": records, "one": scalar_in_python(value, "a")}, text


def test_json_number_literals_are_preserved_regardless_of_sibling_records(spark):
    literals = ["10.0", "10.50", "12345678.0", "1e2", "-0", "1e999", str(10**40)]
    malformed = ["01", "1.", "+1", "{1: 2}"]
    texts = [
        f'[{{"a": {n}}}{sibling}]'
        for sibling in ("", ', {"a": {}}')
        for n in literals + malformed
    ]
    actual = evaluate(spark, F.get(parse_json_records("x", ["a"]), 0)["a"], texts)
    assert actual == (literals + [None] * len(malformed)) * 2
    assert (
        evaluate(spark, get_json_scalar("x", "a"), [f'{{"a":{n}}}' for n in literals])
        == literals
    )


def test_parse_finite_double_accepts_only_decimal_notation(spark):
    valid = {"2": 2.0, "-2.50": -2.5, ".5": 0.5, "1.0E7": 1e7}
    invalid = [
        "",
        "n/a",
        "4,75",
        "NaN",
        "Infinity",
        "2d",
        "0x1p3",
        "1\n",
        "1e999",
        None,
    ]
    actual = evaluate(spark, parse_finite_double(F.col("x")), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_get_event_param_returns_string_value_of_first_matching_entry(spark, inputs):
    cases = [
        ([entry("k", "first"), entry("k", "second")], "first"),
        ([entry("k", number=1), entry("k", "second")], None),
        ([None, entry(None, "x"), entry("K", "x"), entry("k", "")], ""),
        ([{"key": "k", "value": None}], None),
        ([], None),
        (None, None),
    ]
    input_dir = inputs(
        app_events=[event("any", event_params=entries) for entries, _ in cases]
    )
    actual = (
        read_input(spark, input_dir, "app_events")
        .select(get_event_param("k"))
        .toArrow()[0]
        .to_pylist()
    )
    assert actual == [expected for _, expected in cases]


def test_local_date_rolls_over_at_local_midnight(spark):
    times = [datetime(2021, 12, 31, 19, 59, 59, 999999), datetime(2021, 12, 31, 20)]
    expected = [date(2021, 12, 31), date(2022, 1, 1)]
    assert (
        evaluate(spark, dates.local_date("x", "Asia/Dubai"), times, "timestamp_ntz")
        == expected
    )
    epoch_micros = list(map(micros, times))
    assert (
        evaluate(spark, dates.micros_to_date("x", "Asia/Dubai"), epoch_micros)
        == expected
    )


def test_timestamps_round_trip_through_epoch_micros(spark):
    # The second timestamp falls in a DST gap in the test session's time zone.
    times = [datetime(1969, 12, 31, 23, 59, 59, 1), datetime(2021, 3, 14, 2, 30, 0, 7)]
    epoch_micros = list(map(micros, times))
    assert (
        evaluate(spark, dates.time_to_micros("x"), times, "timestamp_ntz")
        == epoch_micros
    )
    assert evaluate(spark, dates.micros_to_time("x"), epoch_micros) == times


@pytest.mark.parametrize(
    ("weekday", "starts"),
    [(dates.FRIDAY, [3, 10, 10, 10]), (dates.SUNDAY, [5, 5, 5, 12])],
)
def test_weeks_start_on_the_given_weekday(spark, weekday, starts):
    thursday_to_sunday = [date(2021, 12, day) for day in (9, 10, 11, 12)]
    actual = evaluate(spark, dates.week_start("x", weekday), thursday_to_sunday)
    assert [day.day for day in actual] == starts
