"""Column expressions: built-in Spark functions only, so every expression stays in
the JVM and inside whole-stage code generation where Spark supports it."""
