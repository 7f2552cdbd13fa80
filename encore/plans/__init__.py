"""Whole jobs: each reads the named input tables of a data folder and returns
its result as a DataFrame (or writes its tables, for the load jobs)."""
