"""Inputs: the job's Parquet tables, the province dictionary and archived log files."""
