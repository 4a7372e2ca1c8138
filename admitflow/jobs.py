"""Runnable jobs: each takes a SparkSession and a warehouse folder and returns the result.

The folder holds one Parquet table per name (`admissions.parquet`,
`admission_extract.parquet`, `extract_lines.parquet`). These functions only wire tables
to the plans in `admitflow.plans`; the plans hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitflow.operators.materialize import shared_path, work_path
from admitflow.plans import analyses, approximate, associations, capacity, cleaning, dashboard, loading, models, patients, profiles, recovery
from admitflow.sources.csv_lines import parse_extract_lines
from admitflow.sources.tables import read_admission_extract, read_admissions, read_extract_lines


def billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.billing_anomalies(read_admissions(spark, data_dir))


def risk_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.risk_segmentation(read_admissions(spark, data_dir))


def doctor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.doctor_scorecard(read_admissions(spark, data_dir))


def insurer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.insurer_coverage(read_admissions(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.monthly_trend(read_admissions(spark, data_dir))


def repeat_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.repeat_patients(read_admissions(spark, data_dir))


def hospital_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.hospital_efficiency(read_admissions(spark, data_dir))


def medication_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.medication_effectiveness(read_admissions(spark, data_dir))


def demographic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.demographic_matrix(read_admissions(spark, data_dir))


def blood_type_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.blood_type_concentration(read_admissions(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpi_summary(read_admissions(spark, data_dir))


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.risk_tier_distribution(read_admissions(spark, data_dir))


def monthly_volume_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_volume_revenue(read_admissions(spark, data_dir))


def medication_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.medication_outcome_mix(read_admissions(spark, data_dir))


def hospital_stay_vs_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.hospital_stay_vs_cost(read_admissions(spark, data_dir))


def billing_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.billing_by_insurer(read_admissions(spark, data_dir))


def negative_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.negative_billing_audit(read_admissions(spark, data_dir))


def yearly_emergency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.yearly_emergency_share(read_admissions(spark, data_dir))


def readmission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.readmission_summary(read_admissions(spark, data_dir))


def top_condition_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_condition_by_demographic(read_admissions(spark, data_dir))


def best_medication_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.best_medication_by_condition(read_admissions(spark, data_dir))


def top_payer_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_payer_by_condition(read_admissions(spark, data_dir))


def repeated_admission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.repeated_admission_rows(read_admissions(spark, data_dir))


def distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.distinct_admissions(read_admissions(spark, data_dir))


def implausible_admissions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.implausible_admissions_audit(read_admissions(spark, data_dir))


def table_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.table_contract_violations(read_admissions(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.name_variant_groups(read_admissions(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.column_null_profile(read_admissions(spark, data_dir))


def comorbidity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.comorbidity_patterns(read_admissions(spark, data_dir))


def critical_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.critical_risk_profile(read_admissions(spark, data_dir))


def patient_lifetime_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.patient_lifetime_rank(read_admissions(spark, data_dir))


def readmission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.readmission_gaps(read_admissions(spark, data_dir))


def hospital_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hospital_monthly_trend(read_admissions(spark, data_dir))


def payer_mix_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.payer_mix_by_hospital(read_admissions(spark, data_dir))


def age_band_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.age_band_risk_matrix(read_admissions(spark, data_dir))


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.stay_length_distribution(read_admissions(spark, data_dir))


def insurer_monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.insurer_monthly_billing(read_admissions(spark, data_dir))


def doctor_hospital_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.doctor_hospital_mix(read_admissions(spark, data_dir))


def approx_patients_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_patients_by_hospital(read_admissions(spark, data_dir))


def approx_monthly_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_monthly_distinct_patients(read_admissions(spark, data_dir))


def billing_percentiles_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.billing_percentiles_by_condition(read_admissions(spark, data_dir))


def extract_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.extract_contract_violations(read_admission_extract(spark, data_dir))


def clean_extract(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Runs the cleaning job: the cleaned rows, also published as header CSV in the folder `output`
    (by default `clean_extract` under the shared work folder) with the records set aside and their
    reasons. `loading.current_cleaning` reads the last run's output there."""
    folder, run = (output, None) if output else (shared_path(spark, "clean_extract"), work_path(spark, "clean_extract"))
    return loading.publish_cleaning_job(read_admission_extract(spark, data_dir), folder, run=run).rows


def extract_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.extract_duplicate_groups(read_admission_extract(spark, data_dir))


def extract_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.extract_file_summary(read_admission_extract(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_arrivals(read_admission_extract(spark, data_dir))


def csv_extract_scan(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The records of all extract files. Malformed lines are written with file and line number to
    `malformed_lines` in the new folder `output`."""
    return _parsed(spark, data_dir, output or work_path(spark, "csv_extract_scan"))


def _parsed(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    parsed = parse_extract_lines(read_extract_lines(spark, data_dir))
    parsed.malformed.write.parquet(f"{folder}/malformed_lines")
    return parsed.records


def clean_csv_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Runs the cleaning job over raw CSV files. Beside the cleaned rows it writes the header CSV
    (`cleaned_csv`), the rejects with their reasons and the malformed lines to the new folder `output`."""
    folder = output or work_path(spark, "clean_csv_files")
    return loading.run_cleaning_job(_parsed(spark, data_dir, folder), f"{folder}/cleaned_csv", f"{folder}/rejects").rows


def already_loaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.already_loaded_records(read_admissions(spark, data_dir), read_admission_extract(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the extract into a fresh table under the session's checkpoint folder
    and write the ten analyses there; returns one row per analysis with its row count."""
    return loading.full_refresh(spark, read_admission_extract(spark, data_dir), work_path(spark, "full_refresh"))


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stay_length_model(read_admissions(spark, data_dir))


def abnormal_result_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.abnormal_result_model(read_admissions(spark, data_dir))


def readmission_within_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.readmission_within_days(read_admissions(spark, data_dir))


def length_of_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.length_of_stay_outliers(read_admissions(spark, data_dir))


def emergency_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.emergency_seasonality(read_admissions(spark, data_dir))


def doctor_case_mix_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.doctor_case_mix_outcomes(read_admissions(spark, data_dir))


def hospital_case_mix_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.hospital_case_mix_outcomes(read_admissions(spark, data_dir))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.monthly_coverage(read_admissions(spark, data_dir))


def resolve_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every admissions row with its patient's key under the shared work folder, and returns
    one row per patient."""
    path = work_path(spark, "linked_admissions")
    patients.link_patients(read_admissions(spark, data_dir)).write.parquet(path)
    return patients.resolve_patients(spark.read.parquet(path))


def concurrent_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.concurrent_stays(read_admissions(spark, data_dir))


def deidentified_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release copy, with tokens keyed by the session's setting `spark.admitflow.tokenSecret`."""
    return patients.deidentified_admissions(read_admissions(spark, data_dir), patients.token_secret(spark))


def hospital_bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.hospital_bed_occupancy(read_admissions(spark, data_dir))


def blood_type_condition_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return associations.blood_type_condition_association(read_admissions(spark, data_dir))


def condition_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return associations.condition_seasonality(read_admissions(spark, data_dir))


def risk_factor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return associations.risk_factor_influence(read_admissions(spark, data_dir))


def recover_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions won back from rejected extract records. Records that still fail are written with
    their reasons under the shared work folder."""
    recovered = recovery.recover_rejected_records(read_admission_extract(spark, data_dir))
    recovered.rejects.write.parquet(f"{work_path(spark, 'recover_rejected_records')}/rejects")
    return recovered.rows
