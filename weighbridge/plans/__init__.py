"""Report plans: pure ``DataFrame -> DataFrame`` compositions, each with a
``run_<report>(spark, data_dir, ...)`` job that reads the tables it needs."""
