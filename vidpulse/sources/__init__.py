"""Readers and writers: raw tables, landed JSON objects, Parquet fact tables."""
