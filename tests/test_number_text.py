"""Evidence numbers print like NumPy rounding followed by Python's shortest float text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.functions.numeric import shortest_decimal_text


def _expected(x: float, digits: int) -> str:
    return repr(float(np.round(x, digits)))


@pytest.mark.parametrize("digits", [1, 2])
def test_random_values_match_numpy_rounding_and_repr(spark, digits):
    rng = np.random.default_rng(7)
    values = np.concatenate(
        [
            rng.uniform(0, 1, 400),
            rng.uniform(0, 100, 400),
            rng.uniform(0, 1e6, 200),
            np.round(rng.uniform(0, 100, 200), digits + 1),
            np.array([0.0, 0.05, 0.15, 0.25, 0.35, 0.545, 2.675, 1.005, 99.95, 100.0, 12345.675]),
        ]
    )
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_decimal_text(F.col("x"), digits)).collect()]
    mismatches = [(float(v), g, _expected(float(v), digits)) for v, g in zip(values, got) if g != _expected(float(v), digits)]
    assert not mismatches, mismatches[:10]


def test_display_formats_match_python_formatting(spark):
    from spendlens.functions.text import count_text, efficiency_text, money_text, percent_text

    rng = np.random.default_rng(11)
    values = np.concatenate(
        [
            rng.uniform(-1000, 1e7, 500),
            np.round(rng.uniform(0, 5000, 300), 1),
            np.round(rng.uniform(0, 5000, 300), 2) + 0.005,
            np.array([0.5, 1.5, 2.5, 1234.5, 0.125, 0.375, 12.25, 12.35, 999999.5, -0.4]),
        ]
    )
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.select(money_text(F.col("x")), count_text(F.col("x")), efficiency_text(F.col("x")), percent_text(F.col("x"))).collect()
    for v, row in zip(values, got):
        v = float(v)
        expected = (f"${v:,.0f}", f"{int(round(v)):,}", f"${v:,.2f}", f"{v:.1f}%")
        assert tuple(row) == expected, (v, tuple(row), expected)
