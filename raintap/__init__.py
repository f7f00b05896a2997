"""Ridership and rainfall analytics on Spark.

The package cleans the raw publications of a surface transit network (daily
ticket validations per line and ticket type, in quarterly delimited files with
drifting layouts) and one weather station's daily observations, joins them,
and reports ridership by weekday, rain level, ticket category, line and year.

Layout:

* :mod:`raintap.functions` - column expressions that parse and clean raw text;
* :mod:`raintap.sources` - readers for stored tables and landed archives;
* :mod:`raintap.operators` - joins, grouping, ranking, deduplication, storage;
* :mod:`raintap.plans` - the reports, as DataFrame-in, DataFrame-out functions;
* :mod:`raintap.streaming` - the same work over arriving rows and files;
* :mod:`raintap.jobs` - each report as a job over a folder of tables.
"""
