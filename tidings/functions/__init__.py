"""Column expressions shared by the operators. All run inside the JVM with no Python UDFs."""
