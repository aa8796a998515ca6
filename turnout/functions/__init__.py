"""Column expressions. All are composed of built-in functions and run inside the JVM."""
