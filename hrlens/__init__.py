"""People analytics on Spark.

Reads the HR tables (employees, departments, jobs, job history and locations),
builds the salary, tenure, turnover and headcount reports, publishes them as CSV,
cleans raw staff extracts and derives the dashboard's chart datasets and headline
metrics. Everything is expressed with DataFrame operations so that Spark plans,
partitions and shuffles the work.
"""

from hrlens.sources.tables import HrTables, read_hr_tables

__all__ = ["HrTables", "read_hr_tables"]
