"""Readers: named Parquet tables, application and name files, Parquet
folders, SQL tables over JDBC, and the message topic."""
