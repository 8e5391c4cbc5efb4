"""Read folders, files, archives, workbooks and queries into DataFrames.

A *file* is a row with its bytes in a ``content`` column. Other columns are passed through.
"""
