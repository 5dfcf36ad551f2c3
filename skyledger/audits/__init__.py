"""Read-only data quality audits of the source data and the effects of loading it."""
