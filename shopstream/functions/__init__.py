"""Column expressions shared by the operators (all JVM-side built-ins except the
query fingerprint, which needs the raw bytes of doubles)."""
