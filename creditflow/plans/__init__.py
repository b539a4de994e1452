"""Runnable jobs. Each takes a SparkSession and the folder holding the input
tables (``loan_messages``, ``application_lines``, ``borrower_names``,
``decision_log``, ``decision_entries``, ``rate_policies``) and returns the
job's result as a DataFrame."""
