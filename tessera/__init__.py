"""tessera: composable PySpark DataFrame operators and jobs.

The package turns raw text and tabular inputs into typed tables, relational
reports, positional pairings, text and categorical features, trained models,
market-basket rules, model metrics and running stream totals. Every job is a
function from a ``SparkSession`` (plus input paths and parameters) to a
``DataFrame``; the heavy lifting is left to Spark SQL, ``pyspark.ml`` and
Structured Streaming.

Subpackages:

* ``sources``   - readers for raw lines, delimited text, LIBSVM, JSON lines and topic dumps
* ``functions`` - column expressions (splitting, hashing, number and date parsing)
* ``operators`` - reusable DataFrame operators (positions, set algebra, baskets, models, metrics)
* ``plans``     - end-to-end jobs bound to named input tables
* ``streaming`` - Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
