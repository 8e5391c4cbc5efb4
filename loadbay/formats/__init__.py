"""Executor-side helpers for file formats that Spark cannot read natively."""
