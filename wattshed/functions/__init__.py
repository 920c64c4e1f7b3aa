"""Column expressions. Everything here runs in the JVM and ignores the session time zone."""
