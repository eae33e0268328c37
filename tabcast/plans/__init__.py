"""The jobs.

A job is a function of a session and a data folder that returns a DataFrame. Jobs that deliver
files also take ``out_dir``; see ``sources.outputs``. The steps that jobs are made of take and
return DataFrames, so they work on tables from any source.

Each package's ``sql`` module states the same results a second time, in plain DuckDB SQL without
regard to scale. The tests hold the jobs to it.
"""
