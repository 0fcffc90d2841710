"""Pre-publication data quality checks and audits of the raw inputs."""
