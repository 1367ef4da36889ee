"""Readers and writers for the tables the jobs keep.

Tables are folders of Parquet (or CSV, for the daily export) files at any
Hadoop path.  Writes that replace data use dynamic partition overwrite, so a
run rewrites only the partitions it touches.
"""
