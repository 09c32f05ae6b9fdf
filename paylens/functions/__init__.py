"""Column functions: pure Column -> Column expressions that stay in the JVM."""
