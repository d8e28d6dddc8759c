"""Trip mart: a PySpark warehouse of taxi trips, from raw deliveries to bronze, silver, gold and reports."""
