"""Column expressions and the value objects that build them. Nothing here triggers a Spark job."""
