"""Loading jobs and reports.

Each public function either transforms DataFrames (named for what it
computes) or reads a data folder and returns the job's result
(``*(spark, data_dir, ...)``).  The stored-table jobs in ``jobs`` apply the
same transforms and write through ``adledger.sinks``.
"""
