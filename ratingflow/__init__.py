"""ratingflow: batch and streaming analytics for user / movie / rating data on Spark.

The package turns raw movie-rating tables (a catalog, star ratings, free-text tags,
external link ids and the text lines of uploaded CSV files) into a cleaned silver
layer, ranked gold reports and a matrix-factorisation recommender.  Every
transformation is a lazy ``DataFrame -> DataFrame`` function; only writers, stream
runners and model training run Spark actions.

Layout:

* ``sources``   - table schemas, raw readers, CSV line parsing, sinks
* ``functions`` - column expressions shared by the operators
* ``operators`` - cleaning, statistics, rankings, audits, merges, recommender
* ``plans``     - the end-to-end flows (bronze -> silver -> gold -> recommendations)
* ``streaming`` - incremental versions of the cleaning and ranking flows
* ``jobs``      - one function per named report, taking ``(spark, root)``
"""

__version__ = "0.1.0"
