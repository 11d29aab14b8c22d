"""hedonic: train a house-price regression model on Spark tables and score listings in batch or as a stream.

Subpackages:

* ``hedonic.sources``    reading sales tables, CSV exports and the listing topic
* ``hedonic.functions``  column functions: JSON decode/encode, hash buckets
* ``hedonic.operators``  DataFrame operators: cleaning, projections, category
                         vocabularies, one-hot encoding, splits, fits, metrics, tuning
* ``hedonic.plans``      whole jobs: training, batch scoring, reports
* ``hedonic.streaming``  the Structured Streaming scoring job
"""

__version__ = "0.1.0"
