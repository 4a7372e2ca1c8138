"""Column names and Spark types each query returns, in order."""

EXPECTED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "age_band_risk_matrix": [
        ("age_band", "StringType"),
        ("risk_tier", "StringType"),
        ("admissions", "LongType"),
        ("pct_within_band", "DecimalType(38,1)"),
    ],
    "already_loaded_records": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
        ("existing_copies", "LongType"),
    ],
    "approx_monthly_distinct_patients": [
        ("month_start", "DateType"),
        ("admissions", "LongType"),
        ("estimated_patients", "LongType"),
    ],
    "approx_patients_by_hospital": [
        ("hospital", "StringType"),
        ("admissions", "LongType"),
        ("estimated_patients", "LongType"),
    ],
    "best_medication_by_condition": [
        ("medical_condition", "StringType"),
        ("medication", "StringType"),
        ("total_prescriptions", "LongType"),
        ("normal_outcomes", "LongType"),
        ("normal_rate_pct", "DecimalType(38,1)"),
    ],
    "billing_anomalies": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("medical_condition", "StringType"),
        ("admission_type", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("condition_avg", "DecimalType(38,2)"),
        ("condition_stddev", "DecimalType(38,2)"),
        ("z_score", "DecimalType(38,2)"),
        ("flag", "StringType"),
    ],
    "billing_by_insurer": [
        ("insurance_provider", "StringType"),
        ("admissions", "LongType"),
        ("total_billed", "DecimalType(38,2)"),
    ],
    "billing_percentiles_by_condition": [
        ("medical_condition", "StringType"),
        ("bills_counted", "LongType"),
        ("p25_billing", "DecimalType(10,2)"),
        ("p50_billing", "DecimalType(10,2)"),
        ("p75_billing", "DecimalType(10,2)"),
        ("p90_billing", "DecimalType(10,2)"),
    ],
    "blood_type_concentration": [
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("observed_count", "LongType"),
        ("pct_within_blood_type", "DecimalType(38,1)"),
        ("avg_billing", "DecimalType(38,2)"),
        ("abnormal_rate_pct", "DecimalType(38,1)"),
        ("concentration_flag", "StringType"),
    ],
    "clean_csv_files": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "clean_extract": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "column_null_profile": [
        ("column_name", "StringType"),
        ("null_count", "LongType"),
        ("distinct_values", "LongType"),
    ],
    "comorbidity_patterns": [
        ("conditions_seen", "StringType"),
        ("patients", "LongType"),
        ("admissions", "LongType"),
    ],
    "critical_risk_profile": [
        ("age_points", "IntegerType"),
        ("stay_points", "IntegerType"),
        ("test_points", "IntegerType"),
        ("admission_points", "IntegerType"),
        ("total_risk_score", "IntegerType"),
        ("admissions", "LongType"),
    ],
    "csv_extract_scan": [
        ("file_name", "StringType"),
        ("line_number", "LongType"),
        ("name", "StringType"),
        ("age", "StringType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "StringType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "StringType"),
        ("room_number", "StringType"),
        ("admission_type", "StringType"),
        ("discharge_date", "StringType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "database_append_load": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "demographic_matrix": [
        ("age_band", "StringType"),
        ("gender", "StringType"),
        ("medical_condition", "StringType"),
        ("patient_count", "LongType"),
        ("avg_billing", "DecimalType(38,2)"),
        ("avg_los_days", "DecimalType(38,1)"),
        ("abnormal_rate_pct", "DecimalType(38,1)"),
        ("pct_of_demographic", "DecimalType(38,1)"),
    ],
    "distinct_admissions": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "doctor_hospital_mix": [
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("admissions", "LongType"),
        ("pct_of_doctor", "DecimalType(38,1)"),
    ],
    "doctor_scorecard": [
        ("doctor", "StringType"),
        ("total_patients", "LongType"),
        ("avg_billing_per_patient", "DecimalType(38,2)"),
        ("total_revenue_generated", "DecimalType(38,2)"),
        ("avg_length_of_stay_days", "DecimalType(38,1)"),
        ("normal_results", "LongType"),
        ("abnormal_results", "LongType"),
        ("inconclusive_results", "LongType"),
        ("abnormal_rate_pct", "DecimalType(38,1)"),
        ("emergency_cases", "LongType"),
        ("volume_rank", "IntegerType"),
        ("billing_rank", "IntegerType"),
    ],
    "extract_contract_violations": [
        ("file_name", "StringType"),
        ("line_number", "LongType"),
        ("reasons", "ArrayType(StringType)"),
    ],
    "extract_duplicate_groups": [
        ("first_file_name", "StringType"),
        ("first_line_number", "LongType"),
        ("records", "LongType"),
        ("room_numbers", "ArrayType(StringType)"),
    ],
    "extract_file_summary": [
        ("file_name", "StringType"),
        ("received_at", "TimestampType"),
        ("records", "LongType"),
        ("invalid_records", "LongType"),
        ("repeated_records", "LongType"),
        ("first_admission", "DateType"),
        ("last_admission", "DateType"),
    ],
    "hospital_efficiency": [
        ("hospital", "StringType"),
        ("total_patients", "LongType"),
        ("avg_los_days", "DecimalType(38,2)"),
        ("avg_billing", "DecimalType(38,2)"),
        ("billing_per_day", "DecimalType(38,2)"),
        ("abnormal_rate_pct", "DecimalType(38,1)"),
        ("num_doctors", "LongType"),
        ("los_efficiency_quartile", "IntegerType"),
        ("outcome_quality_quartile", "IntegerType"),
    ],
    "hospital_monthly_trend": [
        ("hospital", "StringType"),
        ("admission_year", "IntegerType"),
        ("admission_month", "IntegerType"),
        ("total_admissions", "LongType"),
        ("total_billing", "DecimalType(38,2)"),
        ("prev_month_admissions", "LongType"),
        ("mom_growth_pct", "DecimalType(38,1)"),
    ],
    "hospital_stay_vs_cost": [
        ("hospital", "StringType"),
        ("total_patients", "LongType"),
        ("avg_los_days", "DecimalType(38,2)"),
        ("billing_per_day", "DecimalType(38,2)"),
    ],
    "implausible_admissions_audit": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("hospital", "StringType"),
        ("date_of_admission", "DateType"),
        ("discharge_date", "DateType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("length_of_stay", "IntegerType"),
        ("reasons", "ArrayType(StringType)"),
    ],
    "insurer_coverage": [
        ("insurance_provider", "StringType"),
        ("medical_condition", "StringType"),
        ("patient_count", "LongType"),
        ("avg_billing", "DecimalType(38,2)"),
        ("min_billing", "DecimalType(10,2)"),
        ("max_billing", "DecimalType(10,2)"),
        ("total_billed", "DecimalType(38,2)"),
        ("emergency_count", "LongType"),
        ("elective_count", "LongType"),
        ("urgent_count", "LongType"),
    ],
    "insurer_monthly_billing": [
        ("insurance_provider", "StringType"),
        ("month_start", "DateType"),
        ("admissions", "LongType"),
        ("total_billed", "DecimalType(38,2)"),
    ],
    "kpi_summary": [
        ("total_admissions", "LongType"),
        ("distinct_patients", "LongType"),
        ("total_billing", "DecimalType(38,2)"),
        ("avg_billing", "DecimalType(38,2)"),
        ("avg_length_of_stay_days", "DecimalType(38,1)"),
        ("abnormal_rate_pct", "DecimalType(38,1)"),
    ],
    "late_arrivals": [
        ("file_name", "StringType"),
        ("line_number", "LongType"),
        ("received_at", "TimestampType"),
        ("date_of_admission", "DateType"),
        ("days_late", "IntegerType"),
    ],
    "load_extract": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "load_extract_once": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "medication_effectiveness": [
        ("medication", "StringType"),
        ("medical_condition", "StringType"),
        ("total_prescriptions", "LongType"),
        ("normal_outcomes", "LongType"),
        ("abnormal_outcomes", "LongType"),
        ("inconclusive_outcomes", "LongType"),
        ("normal_rate_pct", "DecimalType(38,1)"),
        ("avg_billing", "DecimalType(38,2)"),
        ("avg_los_days", "DecimalType(38,1)"),
    ],
    "medication_outcome_mix": [
        ("medication", "StringType"),
        ("test_results", "StringType"),
        ("admissions", "LongType"),
        ("pct_within_medication", "DecimalType(38,1)"),
    ],
    "merge_new_admissions": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "monthly_trend": [
        ("admission_year", "IntegerType"),
        ("admission_month", "IntegerType"),
        ("month_name", "StringType"),
        ("total_admissions", "LongType"),
        ("total_billing", "DecimalType(38,2)"),
        ("avg_billing", "DecimalType(38,2)"),
        ("emergency_admissions", "LongType"),
        ("prev_month_admissions", "LongType"),
        ("mom_growth_pct", "DecimalType(38,1)"),
    ],
    "monthly_volume_revenue": [
        ("month_start", "DateType"),
        ("admissions", "LongType"),
        ("revenue", "DecimalType(38,2)"),
    ],
    "name_variant_groups": [
        ("normalized_name", "StringType"),
        ("variants", "ArrayType(StringType)"),
        ("admissions", "LongType"),
    ],
    "negative_billing_audit": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "patient_lifetime_rank": [
        ("name", "StringType"),
        ("admissions", "LongType"),
        ("lifetime_billing", "DecimalType(38,2)"),
        ("billing_rank", "LongType"),
    ],
    "payer_mix_by_hospital": [
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("admissions", "LongType"),
        ("pct_within_hospital", "DecimalType(38,1)"),
        ("total_billed", "DecimalType(38,2)"),
    ],
    "readmission_gaps": [
        ("name", "StringType"),
        ("date_of_admission", "DateType"),
        ("admissions_that_day", "LongType"),
        ("previous_admission", "DateType"),
        ("gap_days", "IntegerType"),
    ],
    "readmission_summary": [
        ("admissions_per_patient", "LongType"),
        ("condition_pattern", "StringType"),
        ("patients", "LongType"),
    ],
    "repeat_patients": [
        ("name", "StringType"),
        ("total_admissions", "LongType"),
        ("conditions_seen", "StringType"),
        ("medications_prescribed", "StringType"),
        ("first_admission", "DateType"),
        ("last_admission", "DateType"),
        ("days_as_patient", "IntegerType"),
        ("lifetime_billing", "DecimalType(38,2)"),
        ("avg_billing_per_visit", "DecimalType(38,2)"),
    ],
    "repeated_admission_rows": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
        ("copies", "LongType"),
    ],
    "risk_segmentation": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("medical_condition", "StringType"),
        ("admission_type", "StringType"),
        ("test_results", "StringType"),
        ("length_of_stay", "IntegerType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("total_risk_score", "IntegerType"),
        ("risk_tier", "StringType"),
    ],
    "risk_tier_distribution": [
        ("risk_tier", "StringType"),
        ("admissions", "LongType"),
        ("pct_of_admissions", "DecimalType(38,1)"),
    ],
    "stay_length_distribution": [
        ("medical_condition", "StringType"),
        ("length_of_stay", "IntegerType"),
        ("admissions", "LongType"),
    ],
    "streaming_billing_anomalies": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("medical_condition", "StringType"),
        ("admission_type", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("condition_avg", "DecimalType(38,2)"),
        ("condition_stddev", "DecimalType(38,2)"),
        ("z_score", "DecimalType(38,2)"),
        ("flag", "StringType"),
    ],
    "streaming_extract_load": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "streaming_hospital_daily_admissions": [
        ("hospital", "StringType"),
        ("date_of_admission", "DateType"),
        ("admissions", "LongType"),
        ("emergency_admissions", "LongType"),
    ],
    "streaming_monthly_volume": [
        ("admission_year", "IntegerType"),
        ("admission_month", "IntegerType"),
        ("total_admissions", "LongType"),
        ("total_billing", "DecimalType(38,2)"),
    ],
    "table_contract_violations": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
        ("reasons", "ArrayType(StringType)"),
    ],
    "top_condition_by_demographic": [
        ("age_band", "StringType"),
        ("gender", "StringType"),
        ("medical_condition", "StringType"),
        ("patient_count", "LongType"),
        ("pct_of_demographic", "DecimalType(38,1)"),
        ("abnormal_rate_pct", "DecimalType(38,1)"),
    ],
    "top_payer_by_condition": [
        ("medical_condition", "StringType"),
        ("insurance_provider", "StringType"),
        ("patient_count", "LongType"),
        ("total_billed", "DecimalType(38,2)"),
    ],
    "yearly_emergency_share": [
        ("admission_year", "IntegerType"),
        ("total_admissions", "LongType"),
        ("emergency_admissions", "LongType"),
        ("emergency_share_pct", "DecimalType(38,1)"),
    ],
    "emergency_seasonality": [
        ("admission_month", "IntegerType"),
        ("month_name", "StringType"),
        ("total_admissions", "LongType"),
        ("emergency_admissions", "LongType"),
        ("emergency_share_pct", "DecimalType(38,1)"),
        ("overall_share_pct", "DecimalType(38,1)"),
        ("share_vs_overall_pp", "DecimalType(38,1)"),
    ],
    "doctor_case_mix_outcomes": [
        ("doctor", "StringType"),
        ("admissions", "LongType"),
        ("observed_abnormal", "LongType"),
        ("expected_abnormal", "DecimalType(38,2)"),
        ("observed_rate_pct", "DecimalType(38,1)"),
        ("expected_rate_pct", "DecimalType(38,1)"),
        ("abnormal_ratio", "DecimalType(38,3)"),
        ("z_score", "DecimalType(38,2)"),
        ("flag", "StringType"),
    ],
    "hospital_case_mix_outcomes": [
        ("hospital", "StringType"),
        ("admissions", "LongType"),
        ("observed_abnormal", "LongType"),
        ("expected_abnormal", "DecimalType(38,2)"),
        ("observed_rate_pct", "DecimalType(38,1)"),
        ("expected_rate_pct", "DecimalType(38,1)"),
        ("abnormal_ratio", "DecimalType(38,3)"),
        ("z_score", "DecimalType(38,2)"),
        ("flag", "StringType"),
    ],
    "monthly_coverage": [
        ("month_start", "DateType"),
        ("admissions", "LongType"),
        ("days_with_admissions", "LongType"),
        ("days_in_month", "IntegerType"),
        ("coverage_pct", "DecimalType(38,1)"),
        ("flag", "StringType"),
    ],
    "resolve_patients": [
        ("normalized_name", "StringType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("first_birth_year", "LongType"),
        ("last_birth_year", "LongType"),
        ("name_variants", "ArrayType(StringType)"),
        ("admissions", "LongType"),
        ("admission_days", "LongType"),
        ("first_admission", "DateType"),
        ("last_admission", "DateType"),
    ],
    "hospital_bed_occupancy": [
        ("hospital", "StringType"),
        ("month_start", "DateType"),
        ("bed_days", "LongType"),
        ("avg_daily_patients", "DecimalType(38,1)"),
        ("peak_patients", "LongType"),
        ("peak_day", "DateType"),
    ],
    "concurrent_stays": [
        ("name", "StringType"),
        ("hospital", "StringType"),
        ("date_of_admission", "DateType"),
        ("discharge_date", "DateType"),
        ("total_billed", "DecimalType(38,2)"),
        ("overlapping_stays", "LongType"),
    ],
    "deidentified_admissions": [
        ("patient_token", "StringType"),
        ("age_band", "StringType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("admission_year", "IntegerType"),
        ("admission_type", "StringType"),
        ("length_of_stay", "IntegerType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "recover_rejected_records": [
        ("name", "StringType"),
        ("age", "IntegerType"),
        ("gender", "StringType"),
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("date_of_admission", "DateType"),
        ("doctor", "StringType"),
        ("hospital", "StringType"),
        ("insurance_provider", "StringType"),
        ("billing_amount", "DecimalType(10,2)"),
        ("admission_type", "StringType"),
        ("discharge_date", "DateType"),
        ("medication", "StringType"),
        ("test_results", "StringType"),
    ],
    "blood_type_condition_association": [
        ("blood_type", "StringType"),
        ("medical_condition", "StringType"),
        ("observed_count", "LongType"),
        ("expected_count", "DecimalType(38,2)"),
        ("observed_to_expected", "DecimalType(38,2)"),
        ("adjusted_residual", "DecimalType(38,2)"),
    ],
    "condition_seasonality": [
        ("medical_condition", "StringType"),
        ("calendar_month", "IntegerType"),
        ("admissions", "LongType"),
        ("observed_days", "LongType"),
        ("admissions_per_day", "DecimalType(38,2)"),
        ("seasonal_index", "DecimalType(38,2)"),
    ],
    "risk_factor_influence": [
        ("factor", "StringType"),
        ("risk_tier", "StringType"),
        ("tier_without_factor", "StringType"),
        ("admissions", "LongType"),
        ("pct_of_tier", "DecimalType(38,1)"),
    ],
}
