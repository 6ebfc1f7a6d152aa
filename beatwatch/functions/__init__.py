"""Column expressions that implement the domain rules. All of them run inside the JVM."""
