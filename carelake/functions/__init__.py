"""Column expressions shared by the operators. All are built-ins, so they run inside the JVM."""
