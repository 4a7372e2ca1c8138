"""Physical plan checks: scans read only needed columns with filters pushed down, no
Python UDF in the analyses, the peer statistics join is a broadcast, and no ranked report
moves all groups into one partition."""

from __future__ import annotations

import re

import pytest

from admitflow import jobs
from admitflow.operators.outliers import peer_zscores
from admitflow.plans.analyses import PEER_GROUP
from admitflow.sources.tables import read_admissions
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYSES = [
    "billing_anomalies",
    "risk_segmentation",
    "doctor_scorecard",
    "insurer_coverage",
    "monthly_trend",
    "repeat_patients",
    "hospital_efficiency",
    "medication_effectiveness",
    "demographic_matrix",
    "blood_type_concentration",
    "clean_extract",
    "clean_csv_files",
]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_udf(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(jobs.negative_billing_audit(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(billing_amount), LessThan(billing_amount,0.00)]" in plan


def test_scan_prunes_columns(spark):
    df = jobs.yearly_emergency_share(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<date_of_admission:date,admission_type:string>" in plan


def test_peer_statistics_are_broadcast(spark):
    # The billing analysis checkpoints its few flagged rows before it sorts them, so the join shows
    # in the plan of its first part only.
    df = peer_zscores(read_admissions(spark, data_dir("sf0.001")), PEER_GROUP, "billing_amount")
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


@pytest.mark.parametrize("name", ["doctor_scorecard", "hospital_efficiency", "patient_lifetime_rank"])
def test_global_ranks_are_distributed(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    windows = [line for line in plan_of(df).splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    # A window node prints as "Window [functions], [partition keys], [order]": none may be global.
    assert not [line for line in windows if re.search(r"\], \[\], \[", line)]
