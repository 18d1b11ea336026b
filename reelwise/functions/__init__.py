"""Column helpers: all built-in Spark expressions, so they stay inside
whole-stage code generation."""
