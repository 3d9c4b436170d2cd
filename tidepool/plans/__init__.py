"""Ready-made jobs. Each ``*(spark, root)`` function reads its raw tables from the folder ``root``
and returns the job's result as a DataFrame; the transforms they compose take and return
DataFrames and run unchanged on streaming input."""
