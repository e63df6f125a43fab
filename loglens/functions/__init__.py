"""Column expressions shared by the operators: time buckets, instant
parsing, JSON value text and cursor encoding. All of them are built from
Spark SQL built-ins, so they stay inside whole-stage code generation."""
