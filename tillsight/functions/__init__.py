"""Column expressions. Nothing here triggers a Spark job.

Expressions that are applied to many columns are written as SQL strings. Every ``Column`` operator is a round
trip to the JVM, and for a wide table these add up to seconds before any job starts.
"""
