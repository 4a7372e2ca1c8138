"""Observed against expected events per unit, against a direct Python computation."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from admitflow.operators.standardization import observed_vs_expected


def brute_force(rows):
    by_stratum = defaultdict(lambda: [0, 0])
    for _, stratum, event in rows:
        by_stratum[stratum][0] += 1
        by_stratum[stratum][1] += event is True
    result = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for unit, stratum, event in rows:
        n, events = by_stratum[stratum]
        p = events / n
        cell = result[unit]
        cell[0] += 1
        cell[1] += event is True
        cell[2] += p
        cell[3] += p * (1 - p)
    out = {}
    for unit, (n, observed, expected, variance) in result.items():
        z = (observed - expected) / math.sqrt(variance) if variance > 0 else None
        out[unit] = (n, observed, expected, variance, z)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        unit = "hot" if rng.random() < 0.35 else f"u{rng.randrange(40)}"  # one unit holds a third of the rows
        stratum = rng.choice(["s1", "s2", "s3", "never"])
        event = None if rng.random() < 0.05 else (stratum != "never" and rng.random() < {"s1": 0.2, "s2": 0.5, "s3": 0.8}[stratum])
        rows.append((unit, stratum, event))
    df = spark.createDataFrame(rows, "unit string, stratum string, event boolean")
    result = observed_vs_expected(df, "unit", "stratum", F.col("event")).collect()
    expected = brute_force(rows)
    assert len(result) == len(expected)
    for r in result:
        n, observed, exp, variance, z = expected[r.unit]
        assert (r._n, r._observed) == (n, observed)
        assert math.isclose(r._expected, exp, rel_tol=1e-9)
        assert math.isclose(r._variance, variance, rel_tol=1e-9)
        assert (r._z is None and z is None) or math.isclose(r._z, z, rel_tol=1e-9, abs_tol=1e-12)


def test_unit_with_only_certain_strata_has_no_score(spark):
    rows = [("a", "always", True), ("a", "never", False), ("b", "always", True), ("b", "mixed", False), ("c", "mixed", True)]
    df = spark.createDataFrame(rows, "unit string, stratum string, event boolean")
    result = {r.unit: r for r in observed_vs_expected(df, "unit", "stratum", F.col("event")).collect()}
    assert result["a"]._z is None and result["a"]._expected == 1.0
    assert math.isclose(result["b"]._z, (1 - 1.5) / math.sqrt(0.25))
    assert math.isclose(result["c"]._z, (1 - 0.5) / math.sqrt(0.25))
