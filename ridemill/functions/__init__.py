"""Column expressions. All except ``clean_text`` use built-in Spark functions and run in the JVM."""
