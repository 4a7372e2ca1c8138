"""The analyses, reports, audits, cleaning and loading jobs as DataFrame plans."""
