"""Column expressions shared by the loading jobs.

Every function maps Columns to a Column and stays inside Spark's generated
code; none of them is a Python UDF.
"""

from adledger.functions.columns import *
