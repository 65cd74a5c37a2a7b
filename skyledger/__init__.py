"""skyledger: weather and air-quality observations on Spark.

Land service answers, validate and flatten them into an append-only raw
history, keep one observation per place name and local minute, correct
known location mix-ups, and publish per-location summaries and reports.
"""
