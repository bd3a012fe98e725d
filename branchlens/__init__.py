"""branchlens: enrollment, revenue and receivables analytics on Spark.

The library turns raw spreadsheet exports of a tutoring business with many
branches (payments, student snapshots and discount grants) into prepared
tables and dashboard reports. Every report is a lazy ``DataFrame`` built from
built-in Spark expressions, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions that clean codes and format figures
* ``sources``    table loading, export-file routing and workbook ingest
* ``operators``  the reports (one module per dashboard area)
* ``plans``      jobs that read a folder of tables and run one report
* ``streaming``  Structured Streaming versions of the ingest and reports
"""

import sys

from pyspark import cloudpickle

from branchlens.selection import Selection

__all__ = ["Selection"]

# Functions of this package travel to the executors by value, so only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
