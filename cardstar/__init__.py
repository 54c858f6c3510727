"""cardstar: incremental star-schema loading for card-payment feeds on Apache Spark.

Raw nested records land as JSON files; the library ingests each file once into typed
bronze tables, validates and conforms them into current-state (SCD1) silver tables,
versions the dimensions (SCD2) in gold and links facts to the dimension versions that
were active when each transaction loaded. Every step is a DataFrame operator, so the
same code runs as a daily incremental job, as a Structured Streaming job, or as a
one-pass rebuild of the whole history.
"""

__version__ = "0.1.0"

__all__ = ["session", "specs"]
