"""DataFrame -> DataFrame operators: cleaning, statistics, rankings, audits, merges and
the recommender.  None of them runs an action except model training."""
