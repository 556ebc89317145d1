"""oncosieve: tumor/normal variant and copy-number post-filtering on Spark.

The package tags low-confidence somatic mutation calls (strand bias, mapping
quality, matched-normal reads, second-caller agreement) and re-calls and
filters gene-level copy-number calls (segment size, gene count, clonal
fraction, genome doubling) for every project batch in one distributed job.

Layout:

* ``functions``  null-aware column helpers and text parsers (no UDFs)
* ``sources``    table and raw-file readers, partitioned writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      assembled queries over a folder of tables, and writing jobs
* ``streaming``  incremental versions over arriving files
"""

from oncosieve.settings import Thresholds

__all__ = ["Thresholds"]
