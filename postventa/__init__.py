"""After-sales analytics for a dealership group, built on PySpark DataFrames.

Workshop documents (work orders, sub-orders, invoices, credit notes) and their
lines, parties and vehicles, a month-end staff snapshot, a monthly ledger and two
report feeds become body-shop billing and cycle-time reports, workshop rosters,
net-sales reconciliations and cross-tab reports with every subtotal.

Subpackages:

* ``sources``   -- declared input schemas, readers, JDBC extraction, partitioned sinks
* ``functions`` -- column expressions (fiscal numbers, hour and day differences, ...)
* ``operators`` -- reusable table operators (current version, matrix totals, ...)
* ``plans``     -- the reports and data-quality jobs, one function per job
* ``streaming`` -- Structured Streaming versions of the feed aggregations
"""

__version__ = "0.1.0"
