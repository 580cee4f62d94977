"""Query entry points: each takes a SparkSession and a source folder and returns a DataFrame.

Entry points that write tables take a ``target`` folder, which defaults to a scratch folder.
Results expressible in SQL have an independent reference definition in ``sql/<name>.sql``.
"""
