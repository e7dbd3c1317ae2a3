"""matchform: football match analytics on Spark.

Loads landed match results, team ratings and odds snapshots; derives rolling
form, rating differences and odds-implied probabilities; trains and evaluates a
class-balanced home/draw/away logistic model; and scores upcoming fixtures to
find home bets with positive expected value.  Every step is a DataFrame
operator that Spark plans, partitions and shuffles.
"""

__version__ = "0.1.0"
