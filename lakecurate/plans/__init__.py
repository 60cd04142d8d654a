"""Jobs and reports composed from the operators.

Each module offers pure transforms (DataFrames in, DataFrame out) plus
``run_*`` entry points that take a session and the folder holding the raw
tables, read them with declared schemas and return the result DataFrame.
"""
