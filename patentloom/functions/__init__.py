"""Column expressions for text, dates and names. All of them run in the JVM."""
