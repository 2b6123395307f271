import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from threshfold.frames import create_local_df
from threshfold.functions import arrays, cells, distributions, geo
from threshfold.operators.cleaning import snake_case


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert apply_column_function(spark, function, cases, data_type) == list(
        cases.values()
    )


def test_clean_cell(spark):
    cases = {
        " a b\t": "a b",
        "\xa0NA　": None,
        "na": "na",
        "": None,
        "é": "é",
        "x\n": "x",
        "~ ": "~",
        None: None,
    }
    assert_function_outputs(spark, cells.clean_cell, cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1": 1.0, " -2.5e1\xa0": -25.0, ".5": 0.5, "+3.": 3.0}
    invalid_cases = dict.fromkeys(
        [
            "1,000",
            "1e999",
            "-1e999",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "",
            "१२",
            "1 2",
            None,
        ]
    )
    assert_function_outputs(spark, cells.parse_number, valid_cases | invalid_cases)


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid_cases = {"2024-02-29": date(2024, 2, 29), "2023/01/05": date(2023, 1, 5)}
    assert_function_outputs(
        spark,
        cells.parse_date,
        valid_cases
        | dict.fromkeys(["2023-02-29", "2023-1-5", "2023-01/05", "2023-01-05 10:00"]),
    )


def test_parse_timestamp_tries_each_format(spark):
    cases = {
        "2024-03-01T10:20:30": "03-01 10:20",
        "5 Mar 2024": "03-05 00:00",
        "2024/03/07": "03-07 00:00",
    }
    assert_function_outputs(
        spark,
        lambda x: F.date_format(cells.parse_timestamp(x), "MM-dd HH:mm"),
        cases | {"soon": None},
    )


def test_snake_case():
    cases = {
        "FreeText_Notes": "free_text_notes",
        "HTTPCode2XX": "http_code2_xx",
        " Avg (mm) ": "avg_mm",
    }
    assert {name: snake_case(name) for name in cases} == cases
    assert snake_case("??") == "unnamed_column"


def test_vector_status(spark):
    vectors = [
        [1.0, 2.0],
        None,
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [math.inf, None],
        [0.0, 0.0],
    ]
    statuses = apply_column_function(
        spark,
        lambda x: arrays.vector_status(x, 2, allow_zero=False),
        vectors,
        "array<double>",
    )
    assert statuses == ["ok"] + ["wrong_length"] * 2 + ["not_finite"] * 4 + ["all_zero"]


def test_softmax_and_normalization_are_numerically_stable(spark):
    vectors = [[1e4, 1e4, -1e4], [0.0, 0.0, 0.0]]
    assert apply_column_function(spark, arrays.softmax, vectors, "array<double>") == [
        [0.5, 0.5, 0.0],
        [1 / 3] * 3,
    ]
    assert apply_column_function(spark, arrays.argmax, vectors, "array<double>") == [
        0,
        0,
    ]
    assert apply_column_function(
        spark, arrays.l2_normalize, [[3.0, 4.0], [0.0]], "array<double>"
    ) == [[0.6, 0.8], [0.0]]


def test_tail_probabilities_match_closed_forms_and_reference_tables(spark):
    def compute_p_values(t_values, dof):
        return apply_column_function(
            spark,
            lambda x: distributions.student_two_sided_p_value(x, F.lit(dof)),
            t_values,
            "double",
        )

    assert compute_p_values([0.0, 1.0, -50.0], 1.0) == pytest.approx(
        [1, 0.5, 2 / math.pi * math.atan(1 / 50)], rel=1e-12
    )
    assert compute_p_values([0.3, None], 2.0) == [
        pytest.approx(1 - 0.3 / math.sqrt(2.09), rel=1e-12),
        None,
    ]
    assert compute_p_values([2.228139], 10.0) + compute_p_values(
        [1.959966], 1e6
    ) == pytest.approx([0.05, 0.05], abs=1e-7)
    tail_probabilities = apply_column_function(
        spark, distributions.kolmogorov_tail, [0.0, 0.827574, 1.358099], "double"
    )
    assert tail_probabilities == pytest.approx([1, 0.5, 0.05], abs=1e-6)


def test_haversine(spark):
    assert apply_column_function(
        spark,
        lambda x: geo.haversine_km(F.lit(0), F.lit(0), F.lit(0), x),
        [90.0, 180.0],
        "double",
    ) == (pytest.approx([math.pi / 2 * 6371, math.pi * 6371]))
