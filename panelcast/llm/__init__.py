"""Operators that prepare text for language-model training.

Each module holds one operator and the job that applies it to a folder of
tables.  Operators take and return DataFrames, read only the columns they
name, and accept any further columns.
"""
