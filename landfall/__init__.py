"""landfall: land raw CSV objects as queryable tables with Spark.

The library reads CSV objects from a filesystem or object store, removes
missing-value spellings, infers column types, stages the result, streams staged
files into catalog tables with checkpointed progress, counts words across text
corpora and answers SQL over the tables it manages.  Every step is a DataFrame,
Spark SQL or Structured Streaming plan; nothing is parsed or collected on the
driver beyond one row of type votes and catalog metadata.
"""

__all__ = ["catalog", "functions", "operators", "plans", "sources", "streaming"]
