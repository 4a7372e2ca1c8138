"""Every read-only job against its DuckDB statement of record, on a regular and an odd
data set, plus the exact output columns and types."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from admitflow import jobs
from admitflow.plans import analyses, associations, capacity, cleaning, dashboard, loading, patients, profiles
from tests.conftest import assert_same_rows, data_dir, duck
from tests.expected_columns import EXPECTED_COLUMNS

WITH_SQL = {
    "billing_anomalies": analyses.BILLING_ANOMALIES_SQL,
    "risk_segmentation": analyses.RISK_SEGMENTATION_SQL,
    "doctor_scorecard": analyses.DOCTOR_SCORECARD_SQL,
    "insurer_coverage": analyses.INSURER_COVERAGE_SQL,
    "monthly_trend": analyses.MONTHLY_TREND_SQL,
    "repeat_patients": analyses.REPEAT_PATIENTS_SQL,
    "hospital_efficiency": analyses.HOSPITAL_EFFICIENCY_SQL,
    "medication_effectiveness": analyses.MEDICATION_EFFECTIVENESS_SQL,
    "demographic_matrix": analyses.DEMOGRAPHIC_MATRIX_SQL,
    "blood_type_concentration": analyses.BLOOD_TYPE_CONCENTRATION_SQL,
    "kpi_summary": dashboard.KPI_SUMMARY_SQL,
    "risk_tier_distribution": dashboard.RISK_TIER_DISTRIBUTION_SQL,
    "monthly_volume_revenue": dashboard.MONTHLY_VOLUME_REVENUE_SQL,
    "medication_outcome_mix": dashboard.MEDICATION_OUTCOME_MIX_SQL,
    "hospital_stay_vs_cost": dashboard.HOSPITAL_STAY_VS_COST_SQL,
    "billing_by_insurer": dashboard.BILLING_BY_INSURER_SQL,
    "negative_billing_audit": dashboard.NEGATIVE_BILLING_AUDIT_SQL,
    "yearly_emergency_share": dashboard.YEARLY_EMERGENCY_SHARE_SQL,
    "readmission_summary": dashboard.READMISSION_SUMMARY_SQL,
    "top_condition_by_demographic": dashboard.TOP_CONDITION_BY_DEMOGRAPHIC_SQL,
    "best_medication_by_condition": dashboard.BEST_MEDICATION_BY_CONDITION_SQL,
    "top_payer_by_condition": dashboard.TOP_PAYER_BY_CONDITION_SQL,
    "repeated_admission_rows": profiles.REPEATED_ADMISSION_ROWS_SQL,
    "distinct_admissions": profiles.DISTINCT_ADMISSIONS_SQL,
    "implausible_admissions_audit": profiles.IMPLAUSIBLE_ADMISSIONS_AUDIT_SQL,
    "table_contract_violations": profiles.TABLE_CONTRACT_VIOLATIONS_SQL,
    "column_null_profile": profiles.COLUMN_NULL_PROFILE_SQL,
    "comorbidity_patterns": profiles.COMORBIDITY_PATTERNS_SQL,
    "critical_risk_profile": profiles.CRITICAL_RISK_PROFILE_SQL,
    "patient_lifetime_rank": profiles.PATIENT_LIFETIME_RANK_SQL,
    "readmission_gaps": profiles.READMISSION_GAPS_SQL,
    "hospital_monthly_trend": profiles.HOSPITAL_MONTHLY_TREND_SQL,
    "payer_mix_by_hospital": profiles.PAYER_MIX_BY_HOSPITAL_SQL,
    "age_band_risk_matrix": profiles.AGE_BAND_RISK_MATRIX_SQL,
    "stay_length_distribution": profiles.STAY_LENGTH_DISTRIBUTION_SQL,
    "insurer_monthly_billing": profiles.INSURER_MONTHLY_BILLING_SQL,
    "doctor_hospital_mix": profiles.DOCTOR_HOSPITAL_MIX_SQL,
    "readmission_within_days": profiles.READMISSION_WITHIN_DAYS_SQL,
    "length_of_stay_outliers": profiles.LENGTH_OF_STAY_OUTLIERS_SQL,
    "emergency_seasonality": profiles.EMERGENCY_SEASONALITY_SQL,
    "doctor_case_mix_outcomes": profiles.DOCTOR_CASE_MIX_OUTCOMES_SQL,
    "hospital_case_mix_outcomes": profiles.HOSPITAL_CASE_MIX_OUTCOMES_SQL,
    "monthly_coverage": profiles.MONTHLY_COVERAGE_SQL,
    "extract_contract_violations": cleaning.EXTRACT_CONTRACT_VIOLATIONS_SQL,
    "clean_extract": cleaning.CLEAN_EXTRACT_SQL,
    "extract_duplicate_groups": cleaning.EXTRACT_DUPLICATE_GROUPS_SQL,
    "extract_file_summary": cleaning.EXTRACT_FILE_SUMMARY_SQL,
    "late_arrivals": cleaning.LATE_ARRIVALS_SQL,
    "already_loaded_records": loading.ALREADY_LOADED_RECORDS_SQL,
    "concurrent_stays": patients.CONCURRENT_STAYS_SQL,
    "hospital_bed_occupancy": capacity.HOSPITAL_BED_OCCUPANCY_SQL,
    "blood_type_condition_association": associations.BLOOD_TYPE_CONDITION_ASSOCIATION_SQL,
    "condition_seasonality": associations.CONDITION_SEASONALITY_SQL,
    "risk_factor_influence": associations.RISK_FACTOR_INFLUENCE_SQL,
}

READ_ONLY_JOBS = sorted(
    [*WITH_SQL, "name_variant_groups", "approx_patients_by_hospital", "approx_monthly_distinct_patients",
     "billing_percentiles_by_condition", "csv_extract_scan", "clean_csv_files", "stay_length_model", "abnormal_result_model",
     "resolve_patients", "deidentified_admissions", "recover_rejected_records"]
)


def type_name(data_type: T.DataType) -> str:
    if isinstance(data_type, T.ArrayType):
        return f"ArrayType({type_name(data_type.elementType)})"
    if isinstance(data_type, T.DecimalType):
        return f"DecimalType({data_type.precision},{data_type.scale})"
    return type(data_type).__name__


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    result = getattr(jobs, name)(spark, path)
    expected = duck(path).execute(WITH_SQL[name]).fetchall()
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("name", [n for n in READ_ONLY_JOBS if n in EXPECTED_COLUMNS])
def test_job_columns_and_types(spark, name):
    result = getattr(jobs, name)(spark, data_dir("sf0.001"))
    actual = [(f.name, type_name(f.dataType)) for f in result.schema.fields]
    assert actual == EXPECTED_COLUMNS[name]
