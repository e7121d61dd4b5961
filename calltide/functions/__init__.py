"""Column expressions. All use Spark built-in functions, except Unicode normalisation."""
