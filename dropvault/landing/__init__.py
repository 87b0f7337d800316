"""Landing layer: load each CSV delivery atomically into a typed table, and audit every attempt."""
