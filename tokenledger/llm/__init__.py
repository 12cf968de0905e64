"""Preparing training text at corpus scale: filtering, deduplication, formatting and packing.

Each module holds one operator.  Its functions take and return DataFrames; the
function at the end of a module applies the operator to the tables of a folder.
"""
