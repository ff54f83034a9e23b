"""Column expressions (all JVM-side built-ins) shared by the operators."""
