"""Customer value analytics on Spark.

Turns raw retail invoice lines into clean purchase tables, RFM and point-in-time features,
rule-based and k-means segments, BG/NBD and Gamma-Gamma lifetime-value forecasts,
boosted-tree CLV and churn models, retention recommendations and campaign economics.
Every operator is a DataFrame-to-DataFrame function expressed with Spark SQL and MLlib.
"""

__version__ = "0.1.0"
