"""tableaudit: data-quality auditing and nested-data preparation on Spark.

Everything here is a function from DataFrames (or Columns) to DataFrames (or
Columns).  Metrics, checks, ledger rows and flattened records are all planned
by Catalyst as ordinary aggregates and projections, so the same code runs on a
laptop session and on a large cluster.

Subpackages:

* ``sources``   -- reading and writing the file formats the audits meet.
* ``functions`` -- Column builders (name records, text formatting).
* ``operators`` -- analyzers, checks, flattening, per-key selection.
* ``plans``     -- whole jobs over named tables: profiles, verifications,
                   the incremental file audit and its ledger.
* ``streaming`` -- the file audit as a Structured Streaming query.
"""

__version__ = "0.1.0"
