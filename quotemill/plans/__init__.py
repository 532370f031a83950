"""Batch jobs to extract, catalog, stage and load data, and to maintain their outputs."""
