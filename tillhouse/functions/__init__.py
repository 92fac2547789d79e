"""Column expressions shared by the models. All use built-in Spark functions and run in the JVM."""
