"""Column expressions shared by the analyses.

Everything here is a native Spark expression, so it stays inside whole-stage codegen.
Money and rates are computed in decimal arithmetic: a mean is the exact decimal sum over
the row count, and rounding is half away from zero, as SQL NUMERIC rounding does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result types of the rounded figures.
MONEY = "decimal(38,2)"

# Bills are cast to decimal(12,2) before summing, so a sum is decimal(22,2): room for
# 10^20 dollars. An unrounded mean divides that by a decimal(15,0) count and keeps 18 places.
_BILL_SUM_INPUT = "decimal(12,2)"
_COUNT = "decimal(15,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int) -> Column:
    """ROUND to `places` decimals, ties away from zero, as a decimal(38, places)."""
    return F.round(col(c), places).cast(f"decimal(38,{places})")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded to `places` decimals, ties away from zero, computed exactly.

    `num` and `den` are exact numbers with at most two decimals (sums of bills, counts, day
    totals). Both are scaled to integers and the rounding is done by integer division,
    round(n / d) = sign · ((2·|n|·10^p + |d|) div (2·|d|)) / 10^p, so no intermediate
    decimal type can lose digits. Null when den is 0 or either side is null.
    """
    n = (num * F.lit(100)).cast("decimal(38,0)")
    d = (den * F.lit(100)).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * F.lit(2 * 10**places) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})"))


# Hundredths are summed in two 64-bit parts: the value divided by 2^20 (rounded down) and
# the remainder.
_SPLIT_BITS = 20


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact sum of the non-null values of a column with at most two decimals
    (bills, day counts) as decimal(22,2); null when there are none.

    Each value is taken in hundredths as a 64-bit integer (at most 10^12 in magnitude) and
    split into a high part, floor(v / 2^20), and a low part, 0 <= v - high * 2^20 < 2^20.
    Both parts are summed as 64-bit integers, which Spark adds far faster than wide
    decimals, and neither total can overflow before about 9 * 10^12 rows in one group. The
    two totals are combined in decimal once per group."""
    hundredths = (col(c).cast(_BILL_SUM_INPUT) * F.lit(100)).cast("long")
    high = F.sum(F.shiftright(hundredths, _SPLIT_BITS)).cast("decimal(20,0)")
    low = F.sum(hundredths.bitwiseAND(F.lit((1 << _SPLIT_BITS) - 1))).cast("decimal(20,0)")
    total = high * F.lit(1 << _SPLIT_BITS).cast("decimal(8,0)") + low
    return (total * F.lit(Decimal("0.01"))).cast("decimal(22,2)")


def money_sum(c: str | Column) -> Column:
    """Aggregate: exact sum of the non-null bills as decimal(22,2); null when there are none."""
    return exact_sum(c)


def money_total(c: str | Column) -> Column:
    """Aggregate: the sum of the non-null bills as the reported decimal(38,2)."""
    return money_sum(c).cast(MONEY)


def exact_mean(total: Column, count: Column) -> Column:
    """total / count as a decimal with 18 places, null when count is 0; for ordering and z-scores."""
    return F.try_divide(total.cast("decimal(22,2)"), count.cast(_COUNT))


def money_mean(c: str | Column) -> Column:
    """Aggregate: unrounded mean of the non-null bills (18 places)."""
    return exact_mean(money_sum(c), F.count(col(c)))


def mean_rounded(c: str | Column, places: int) -> Column:
    """Aggregate: mean of the non-null values of a bill or day-count column, rounded exactly."""
    c = col(c)
    return round_ratio(exact_sum(c), F.count(c), places)


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """100 × part / whole for two counts, rounded half away from zero; null when whole is 0."""
    return round_ratio(part * F.lit(100), whole, places)


def count_equal(c: str | Column, value: str) -> Column:
    """Aggregate: rows whose text equals `value` exactly (case-sensitive, untrimmed)."""
    return F.count_if(col(c) == F.lit(value))


def ratio_of_means(sum_a: Column, count_a: Column, sum_b: Column, count_b: Column, places: int) -> Column:
    """(sum_a / count_a) / (sum_b / count_b), rounded; null when either mean is null or the
    second mean is 0. Each mean skips its own nulls."""
    total_a, total_b = (s.cast("decimal(22,2)") for s in (sum_a, sum_b))
    n_a, n_b = (n.cast(_COUNT) for n in (count_a, count_b))
    return round_ratio(total_a * n_b, n_a * total_b, places)


def stay_days(discharge: str | Column = "discharge_date", admission: str | Column = "date_of_admission") -> Column:
    """Discharge minus admission in whole days; null when discharge is null; may be negative."""
    return F.datediff(col(discharge), col(admission))


def threshold_label(c: str | Column, cuts: Sequence[tuple[str, float, object]], default: object) -> Column:
    """Searched CASE over ('>' or '>=', limit, result) cuts; the first match wins, null falls through."""
    c = col(c)
    expr = None
    for op, limit, result in cuts:
        cond = c > F.lit(limit) if op == ">" else c >= F.lit(limit)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(default))


def category_score(c: str | Column, mapping: dict[str, object], default: object) -> Column:
    """CASE on exact, case-sensitive text equality; null and unlisted values give `default`."""
    c = col(c)
    expr = None
    for value, result in mapping.items():
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(default))


def range_band(c: str | Column, bands: Sequence[tuple[int, int, str]], default: str) -> Column:
    """CASE on inclusive BETWEEN ranges; anything outside every range gets `default`."""
    c = col(c)
    expr = None
    for low, high, label in bands:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Age bands of the demographic analyses: (low, high, label), inclusive at both ends.
# Every other age, negative ones included, is elderly.
AGE_BANDS: list[tuple[int, int, str]] = [
    (0, 17, "0-17 (Pediatric)"),
    (18, 34, "18-34 (Young Adult)"),
    (35, 54, "35-54 (Middle Aged)"),
    (55, 74, "55-74 (Senior)"),
]
ELDERLY_BAND = "75+ (Elderly)"


def age_band(c: str | Column = "age") -> Column:
    return range_band(c, AGE_BANDS, ELDERLY_BAND)


# Risk score parts: age limits are inclusive, stay limits exclusive; text matches are exact.
AGE_POINTS = [(">=", 75, 3), (">=", 55, 2), (">=", 35, 1)]
STAY_POINTS = [(">", 25, 3), (">", 15, 2), (">", 7, 1)]
TEST_POINTS = {"Abnormal": 2, "Inconclusive": 1}
ADMISSION_POINTS = {"Emergency": 2, "Urgent": 1}
# Risk tiers by total score, highest first.
RISK_TIERS = [(">=", 8, "CRITICAL"), (">=", 5, "HIGH RISK"), (">=", 3, "MODERATE")]
LOW_RISK = "LOW RISK"


@dataclass(frozen=True)
class RiskRules:
    """Points for age, stay, test result and admission type, and the tiers of their sum. Cuts are
    (operator, limit, result), highest first; the first that holds counts."""

    age: Sequence[tuple[str, float, int]] = tuple(AGE_POINTS)
    stay: Sequence[tuple[str, float, int]] = tuple(STAY_POINTS)
    test_results: Mapping[str, int] = field(default_factory=lambda: dict(TEST_POINTS))
    admission_type: Mapping[str, int] = field(default_factory=lambda: dict(ADMISSION_POINTS))
    tiers: Sequence[tuple[str, float, str]] = tuple(RISK_TIERS)
    lowest_tier: str = LOW_RISK


STANDARD_RISK = RiskRules()


def age_points(c: str | Column = "age") -> Column:
    return threshold_label(c, AGE_POINTS, 0).cast("int")


def stay_points(stay: Column) -> Column:
    return threshold_label(stay, STAY_POINTS, 0).cast("int")


def test_points(c: str | Column = "test_results") -> Column:
    return category_score(c, TEST_POINTS, 0).cast("int")


def admission_points(c: str | Column = "admission_type") -> Column:
    return category_score(c, ADMISSION_POINTS, 0).cast("int")


def risk_score(stay: Column | None = None, rules: RiskRules = STANDARD_RISK) -> Column:
    """Additive risk score of an admissions row, 0–10 by the standard rules."""
    stay = stay_days() if stay is None else stay
    by_size = threshold_label("age", rules.age, 0) + threshold_label(stay, rules.stay, 0)
    by_text = category_score("test_results", rules.test_results, 0) + category_score("admission_type", rules.admission_type, 0)
    return (by_size + by_text).cast("int")


def risk_tier(score: Column, rules: RiskRules = STANDARD_RISK) -> Column:
    return threshold_label(score, rules.tiers, rules.lowest_tier)


def month_start(c: str | Column = "date_of_admission") -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col(c), "month")


def month_abbrev(c: str | Column = "date_of_admission") -> Column:
    """English three-letter month name, 'Jan' … 'Dec'."""
    return F.date_format(col(c), "MMM")


# A check is a boolean condition and the label reported when it holds.
Check = tuple[Column, str]


def any_check(checks: Sequence[Check]) -> Column:
    """True when at least one check holds (a null condition does not hold); never null."""
    held = [F.coalesce(cond, F.lit(False)) for cond, _ in checks]
    result = held[0]
    for h in held[1:]:
        result = result | h
    return result


def check_labels(checks: Sequence[Check]) -> Column:
    """Labels of the checks that hold, distinct and sorted by code point; empty array when none.

    Built from `concat_ws`, `split` and `sort_array`, which compile into whole-stage code.
    (`array_compact` and `array_sort` are higher-order functions that Spark evaluates row by
    row in interpreted mode, which would pull every check out of the generated code.)"""
    for _, label in checks:
        if "," in label:
            raise ValueError(f"check label {label!r} must not contain a comma")
    joined = F.concat_ws(",", *[F.when(cond, F.lit(label)) for cond, label in checks])
    labels = F.sort_array(F.array_distinct(F.split(joined, ",")))
    return F.when(joined == F.lit(""), F.array().cast("array<string>")).otherwise(labels)
