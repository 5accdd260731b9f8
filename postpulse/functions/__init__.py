"""Column expressions shared by batch and streaming jobs (all JVM built-ins, no Python UDFs)."""
