"""reelstats: film-catalogue and country-indicator analytics on Apache Spark.

Loads raw film, credit, rating and indicator tables; models, cleans and
audits them; and answers reports that relate budgets, takings and ratings to
GDP and population.  See ``reelstats.jobs`` for the runnable jobs.
"""
