"""tidelist: per-site marine species checklists from eDNA detections and database lists.

The package is a set of DataFrame -> DataFrame operators built from Spark's
built-in expressions. All sites are processed together: every statistic is a
``groupBy`` that carries ``site`` in its keys, so one plan covers the whole
survey however many sites it holds.

Layout
------
``functions``  column expressions and aggregate shorthands (null semantics, taxon ids, group rules)
``sources``    table readers, survey-file readers and the CSV / JSON writers
``operators``  the table work: cleaning, taxonomy resolution, checklists, statistics, reports
``plans``      named jobs that read a table folder and return one DataFrame each, plus the publish run
``streaming``  Structured Streaming ingest and running aggregates, and the per-site refresh
"""

__version__ = "0.1.0"
