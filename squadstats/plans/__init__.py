"""Composite plans: the team statistics transform, its table shape, reports
derived from it, and the batch jobs that read lines and append to the table."""
