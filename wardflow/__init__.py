"""Hospital operations warehouse and reporting jobs on Apache Spark.

Start with ``wardflow.plans`` (jobs over a folder of extracts) or
``wardflow.operators`` (DataFrame-to-DataFrame building blocks).
"""

__version__ = "0.1.0"
