"""Row-level expressions, written as Spark SQL strings so that wide projections are cheap to build."""
