"""Whole jobs over a folder of Parquet tables.

Each job function takes ``(spark, tables_dir)`` — a folder holding
``<table>.parquet`` — plus optional parameters, reads the tables it needs,
does its work as Spark jobs and returns a DataFrame.  Jobs that must write
results put them under a new folder in the cluster's shared checkpoint folder
unless an output folder is given.
"""
