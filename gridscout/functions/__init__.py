"""Column -> Column building blocks. All are built-in Spark expressions, so
they run inside the JVM (most inside whole-stage code generation)."""
