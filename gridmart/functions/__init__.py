"""Column expressions used across the pipelines (all JVM-side, codegen-friendly)."""
