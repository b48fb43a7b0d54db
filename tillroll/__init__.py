"""Retail decision-support reports, table layouts and run-log analytics on Spark.

Subpackages: ``sources`` (schemas, table access, views, serving layouts, dataset
growth), ``functions`` (calendar keys, integer arithmetic, output typing),
``operators`` (reusable DataFrame operators), ``plans`` (the reports and the
suite) and ``streaming`` (live run-log throughput).
"""

__version__ = "0.1.0"
