"""farelens: batch analytics on trip records, built on Spark DataFrames.

Subpackages:

- ``sources``: declared schemas, readers, writers and the shared workspace;
- ``functions``: column expressions (calendar fields, local clocks, ratios);
- ``operators``: DataFrame -> DataFrame steps (cleaning, lookups, maxima with
  ties, top-k, fixed windows, profiling, approximate aggregates, dedupe);
- ``plans``: the ready-made jobs over a dataset folder;
- ``streaming``: the same work kept up to date over arriving trip files.
"""

__version__ = "0.1.0"
