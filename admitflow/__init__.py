"""admitflow: hospital admission analytics on Spark.

Cleans, deduplicates, validates and loads raw admission extracts, and computes the
analyses, dashboard tables and audits over the loaded admissions table. Every job is a
DataFrame plan; see README.md for the list.
"""
