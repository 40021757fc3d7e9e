"""The reports and jobs. Each module holds DataFrame-level functions (tables in,
result out) and ``*_job(spark, root, ...)`` functions that read the input tables
under ``root`` and run one report with its parameters."""
