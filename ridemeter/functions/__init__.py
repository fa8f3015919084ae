"""Column expressions shared by batch and streaming code. All of them run in the JVM."""
