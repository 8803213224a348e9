"""Column expressions for data cleaning. All use built-in Spark SQL functions, so they run in the JVM."""
