"""Column expressions. All use built-in Spark functions only and run in the JVM."""
