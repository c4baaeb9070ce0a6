"""shelfwise: retail feed cleaning, customer scoring and store KPIs on Spark.

Every operator takes and returns DataFrames (or Columns), so a job is a
declarative plan that Catalyst optimizes end to end.  Modules:

- ``functions``: Column helpers (parsing of dirty text, exact rounding and sums).
- ``sources``:   reading landed feeds and CSV drops, writing and publishing tables.
- ``operators``: cleaning (bronze), customers (silver), store KPIs (gold),
                 reports, data-quality checks, feed monitoring, dimensions, layout.
- ``plans``:     end-to-end jobs over a folder of landed tables.
- ``streaming``: continuous ingestion of transaction drops.
"""

AS_OF = "2026-04-15"
