"""Ready-made analyses built from the operators.

Each module holds DataFrame-to-DataFrame analyses with parameters, plus one
function per named query taking ``(spark, folder)``, where ``folder`` holds
the input tables as ``<name>.parquet``. Modules also carry expected-result SQL for
the queries whose result SQL can state, used by the tests to check them.
"""
