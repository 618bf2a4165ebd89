"""Predefined queries. Each takes a SparkSession and the input table directory, and returns one DataFrame.

The queries run the operators and jobs with the default settings. Each module has a companion `<module>_sql.py`
with an independent DuckDB SQL reference implementation, and the tests compare the results of the two.
"""
