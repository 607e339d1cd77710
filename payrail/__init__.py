"""payrail: payment intake, ledger, fraud scoring and settlement as Spark jobs.

The package is organised by layer:

* ``sources``   - typed readers and writers for the tables and the event log.
* ``functions`` - column expressions (amount parsing, ids, keys, JSON payloads).
* ``operators`` - DataFrame -> DataFrame steps (intake, events, lifecycle, ledger,
  fraud, settlement, reports) plus the skew-safe ordered scans they share.
* ``plans``     - whole jobs that read a table folder and return a result.
* ``streaming`` - the same jobs on Structured Streaming, with committed results as their state.
"""

__version__ = "0.1.0"
