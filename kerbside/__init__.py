"""kerbside: bus delay analytics on Spark.

Raw vehicle position reports and hourly weather go in; cleaned and keyed
reports, delay facts, a stop dimension with estimated locations, a
production fact joined with weather, and monthly marts come out.

Packages:

- ``kerbside.functions``: column expressions (time parsing, schedule
  repair, surrogate keys, geometry).
- ``kerbside.sources``: the raw tables and feed CSV lines.
- ``kerbside.operators``: DataFrame-to-DataFrame transformations.
- ``kerbside.plans``: jobs that read tables, run operators and write
  tables, each callable as ``job(spark, data_dir)``.
- ``kerbside.streaming``: the same jobs over a stream of reports.
"""

__version__ = "0.1.0"
