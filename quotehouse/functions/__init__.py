"""Column expressions shared by the jobs: money rounding and bar changes,
zone-less timestamp literals, and arrays of codes built in generated code."""
