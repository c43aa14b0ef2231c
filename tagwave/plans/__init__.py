"""Jobs: each function takes (spark, folder of tables) and returns a DataFrame.

SQL constants beside a job state its result over the same tables in
DuckDB's dialect; the test suite runs both and compares them.
"""
