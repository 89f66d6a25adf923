"""Column expressions that take column names and are evaluated in the JVM."""
