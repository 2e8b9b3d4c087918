"""Tests for the SQL expression builders. All malformed input is synthetic."""

import csv
import io
import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import udf

from callfirst.functions.clock import (
    MICROS_PER_HOUR,
    floor_to_interval,
    to_epoch_micros,
)
from callfirst.functions.stats import erfc, two_sided_p_value
from callfirst.functions.text import split_csv_line, finite, literal, to_number, to_time
from callfirst.plans.frames import create_local_dataframe


def evaluate_expr(spark, sql, values, data_type="string"):
    return [
        row[0]
        for row in create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        .selectExpr(sql)
        .collect()
    ]


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5, "1E-3": 0.001}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "1d",
        "0x10",
        "1 2",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    assert evaluate_expr(spark, to_number("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_time_accepts_only_valid_complete_timestamps(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01",
        "2025-01-01T00:00:00",
        "0000-01-01 00:00:00",
    ]
    assert evaluate_expr(spark, to_time("x"), invalid) == [None] * len(invalid)
    assert evaluate_expr(spark, to_time("x"), ["2024-02-29 23:59:59"]) == [
        datetime(2024, 2, 29, 23, 59, 59)
    ]


def test_to_epoch_micros_ignores_daylight_saving(spark):
    timestamps = [datetime(2025, 3, 30, hour, 30) for hour in (1, 2, 3)]
    first, second, third = evaluate_expr(
        spark, to_epoch_micros("x"), timestamps, "timestamp_ntz"
    )
    assert (second - first, third - second) == (MICROS_PER_HOUR, MICROS_PER_HOUR)


def test_floor_to_interval_rounds_down_before_and_after_epoch(spark):
    assert evaluate_expr(
        spark, floor_to_interval("x", 10), [-11, -10, -1, 0, 19], "bigint"
    ) == [-20, -10, -10, 0, 10]


def test_split_csv_line_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    fields = ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(900)]
    records = [rng.sample(fields, rng.randint(1, 5)) for _ in range(300)]
    records.append(['",' * 50_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expr(spark, split_csv_line("x"), buffer.getvalue().splitlines())
        == records
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "two\nlines",
        "100\\%",
        "😀",
        "-- /*",
    ],
)
def test_literal_preserves_special_characters(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_erfc_is_accurate_in_far_tail(spark):
    points = [i / 20 for i in range(520)]
    assert evaluate_expr(spark, erfc("x"), points, "double") == pytest.approx(
        list(map(math.erfc, points)), rel=1e-12, abs=0
    )


def test_p_values_stay_between_zero_and_one(spark):
    p_values = evaluate_expr(
        spark, two_sided_p_value("x"), [-0.3, 0.0, 1.959964, 37.3, 1e4, None], "double"
    )
    assert p_values == [1, 1, pytest.approx(0.05), 0, 0, None]


def test_finite_evaluates_input_once_and_preserves_finite_values(spark):
    calls = spark.sparkContext.accumulator(0)
    spark.udf.register(
        "counted",
        udf(lambda text: calls.add(1) or float(text), "double").asNondeterministic(),
    )
    valid = ["0.0", "-0.0", "0.1", "-7.0", "5e-324", "1.7976931348623157e+308"]
    invalid = ["inf", "-inf", "nan"]
    assert list(
        map(repr, evaluate_expr(spark, finite("counted(x)"), valid + invalid))
    ) == valid + ["None"] * len(invalid)
    assert calls.value == len(valid + invalid)
