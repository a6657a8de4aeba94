"""A job-postings data mart on Spark: load a paginated JSON feed into two tables for reporting."""
