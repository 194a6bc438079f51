"""Column expressions that use only built-in Spark functions and run inside the JVM."""
