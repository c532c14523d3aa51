"""Column expressions: Columns in, Columns out, evaluated in the JVM."""
