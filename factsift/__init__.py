"""factsift: Spark-native classification of fact-checked statements.

The package reads landed statement records, cleans and encodes them into
numeric features, trains linear SVM, logistic regression and random forest
models, scores held-out rows and reports evaluation metrics.  Every step is a
Spark DataFrame transformation so the work scales with the cluster:

* ``factsift.sources``   table reads, landed TSV lines, report sinks, code book store
* ``factsift.functions`` column expressions (labels, counts, report text)
* ``factsift.operators`` dedup, ranking, dictionaries, features, models, metrics
* ``factsift.plans``     end-to-end jobs and one query function per report
* ``factsift.streaming`` Structured Streaming ingestion, scoring and metrics
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
