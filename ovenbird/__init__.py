"""ovenbird: sensor ETL and batch credit scoring on Spark DataFrames.

Subpackages:

- ``functions``: column expressions (temperature, reading time, scoring, text parsing).
- ``sources``: readers and writers for tables, landed JSON and staged CSV.
- ``operators``: DataFrame-to-DataFrame steps (filters, de-duplication, validation,
  identities, keyed table mutations, batch scoring).
- ``plans``: end-to-end jobs and reports built from the operators.
- ``streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
