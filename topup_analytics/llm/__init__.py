"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a thin job
``*_job(spark, data_dir)`` that applies it to a folder of Parquet tables.
"""
