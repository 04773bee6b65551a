"""Spark jobs measuring how city travel changed beside daily case counts.

Subpackages:

* ``functions`` - column expressions (date parsing, calendar keys, rounding)
* ``sources`` - raw-table readers, CSV scans, sinks, shared workspace
* ``operators`` - reusable DataFrame operators (running totals, alignment,
  bands, graph iterations)
* ``plans`` - the jobs, one module per subject
* ``streaming`` - incremental versions of the daily and hourly jobs
"""

__version__ = "0.1.0"
