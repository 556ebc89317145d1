"""Assembled queries over a folder of input tables, and the writing jobs.

Every query function takes ``(spark, folder)`` and returns a lazy DataFrame;
the ``*_SQL`` constants beside them state the same result in plain SQL over
tables registered under their names, and serve as independent checks.
"""
