"""Column expressions for times, text, numbers and JSON. All of them run inside the JVM."""
