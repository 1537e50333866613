from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lapseguard.functions import addresses, dates, names, predicates, text
from tests.awkward import DST_GAP_TIMESTAMP
from tests.building import TODAY, day, make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each value in a list."""

    def apply(column_fn, data_type, inputs):
        df = make_df(spark, f"value {data_type}", [[value] for value in inputs])
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply


def test_date_predicates_have_inclusive_bounds(evaluate):
    expiry_dates = [day(offset) for offset in (-1, 0, 30, 31, None)]
    within = evaluate(
        lambda expiry: dates.due_within(expiry, TODAY, 30), "date", expiry_dates
    )
    between = evaluate(
        lambda expiry: dates.due_between(expiry, TODAY, 0, 30), "date", expiry_dates
    )
    assert within == [True, True, True, False, None]
    assert between == [False, True, True, False, None]


def test_timestamp_functions_ignore_daylight_saving(evaluate):
    timestamps = [DST_GAP_TIMESTAMP, None]
    assert evaluate(dates.log_timestamp, "timestamp_ntz", timestamps) == [
        "2024-03-10 02:30:59",
        None,
    ]
    assert evaluate(dates.hour_start, "timestamp_ntz", timestamps) == [
        datetime(2024, 3, 10, 2),
        None,
    ]
    assert evaluate(lambda _: dates.run_timestamp(DST_GAP_TIMESTAMP), "int", [0]) == [
        DST_GAP_TIMESTAMP
    ]


def test_non_blank_treats_spaces_but_not_tabs_as_blank(evaluate):
    actual = evaluate(predicates.non_blank, "string", [None, "", "  ", "\t", " a "])
    assert actual == [False, False, False, True, True]


def test_template_inserts_values_unchanged(evaluate):
    def render(value):
        return text.render_template("{{{name}}} 100%", {"name": value})

    assert evaluate(render, "string", ["{name} $1", None]) == [
        "{{name} $1} 100%",
        "{} 100%",
    ]


@pytest.mark.parametrize("template", ["{other}", "{name:>9}", "{name!r}", "{}"])
def test_template_rejects_unsupported_placeholders(spark, template):
    with pytest.raises(ValueError, match="plain fields"):
        text.render_template(template, {"name": F.col("name")})


def test_stable_id_avoids_concatenation_collisions(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,b", ""),
        ("a", "b,"),
    ]
    df = make_df(spark, "a string, b string", pairs * 2)
    ids = df.select(text.stable_id(F.col("a"), F.col("b")))
    assert ids.distinct().count() == len(pairs)


def test_composed_normalizes_unicode_to_nfc(evaluate):
    actual = evaluate(text.composed, "string", ["Zoé", "한", "plain", None])
    assert actual == ["Zoé", "한", "plain", None]


def test_run_user_defaults_to_spark_user(spark, evaluate):
    assert evaluate(lambda _: text.run_user(), "int", [0]) == [
        spark.sparkContext.sparkUser()
    ]


def test_address_validation_matches_entire_string(evaluate):
    long_domain = "a@" + "b." * 50_000
    inputs = [long_domain + "org", long_domain, "a@x.org\n", " a@x.org", " ", None]
    actual = evaluate(addresses.address_problem, "string", inputs)
    assert actual == [None, "malformed", "malformed", "padded", "blank", "missing"]


def test_name_variants_normalize_to_same_tokens(evaluate):
    spellings = ["Yuri Mikhailov", "МИХАЙЛОВ, Юри", " Júri Mihailov (guest, retired)"]
    actual = evaluate(
        lambda name: names.tokenize_name(names.normalize_spelling(name)),
        "string",
        spellings,
    )
    assert actual == [["iuri", "mihailov"]] * 3
