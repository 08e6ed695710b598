"""Jobs and reports, grouped by purpose.

A *report* is a function of ``(spark, data_dir)`` that reads the input tables and returns a
DataFrame. Reports that also write data accept an output directory, which defaults to a temporary
directory that exists for the lifetime of the application.
"""
