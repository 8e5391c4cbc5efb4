"""Sinks that write DataFrames to tables, databases, named files, archives and workbooks."""
