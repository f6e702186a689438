"""The analyses, one module per subject.

Each analysis takes DataFrames and returns a DataFrame. Next to it sits a
``run_*`` function that reads the tables it needs from a folder, and, where
the result can be stated in SQL, a ``*_SQL`` constant: the same question as a
DuckDB query over tables registered under their names, used by the tests.
"""
