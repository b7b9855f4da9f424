"""Column expressions shared by the operators. All are built-ins and run inside the JVM."""
