"""Column expressions. Everything here builds ``pyspark.sql.Column`` trees, so
it runs inside the JVM under whole-stage code generation."""
