"""credrisk: loan-default risk analytics on Spark.

Load and clean application and label tables, profile them, measure default
rates by segment and quantile, evaluate the four-condition approval rule,
prepare features, balance classes, train and compare classifiers, and score
applications in batch or with Structured Streaming.  Everything is expressed
with the DataFrame API and Spark ML so that it scales with the cluster.
"""

__version__ = "0.1.0"
