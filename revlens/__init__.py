"""revlens: distributed product-review sentiment analytics on Spark.

Cleans raw review exports, labels reviews from their star ratings, trains and
applies a TF-IDF + multinomial logistic-regression classifier, keeps predictions
in a keyed snapshot store and reports on them. Every step is a DataFrame or streaming
job; nothing but small aggregates and the fitted model reaches the driver.
"""

__version__ = "0.1.0"
