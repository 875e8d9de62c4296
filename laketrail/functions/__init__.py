"""Column expressions and schema helpers. None of them triggers a Spark job."""
