"""periodica: a Spark-native integrator for scholarly-journal catalogues.

Directory dumps (one line per journal per dump) and subject-ranking files (nested
records) are cleaned, linked by ISSN and queried as lazy DataFrame plans. Every
operator is a plain function from DataFrames to a DataFrame built from Spark's own
functions, so Catalyst prunes columns, pushes filters into the scans and picks the
join strategy.

Layout:

- ``functions``: column expressions (stripping, Yes/No flags, ISSN pattern, keys).
- ``sources``: table, CSV and JSON readers and the table sinks.
- ``operators``: the data work (cleaning, catalogue, rankings, linking, searches,
  lookups, triples, validation, profiling, clusters).
- ``plans``: ready-made jobs that read a folder of tables and run one operator.
- ``streaming``: Structured Streaming versions of the loads and lookups.
"""

__version__ = "0.1.0"
