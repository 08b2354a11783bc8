"""Column expressions for timestamps, money, identifiers and JSON payloads. All of them run in the JVM."""
