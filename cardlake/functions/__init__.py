"""Column expressions. All are Spark built-ins, so they run in the JVM without Python workers."""
