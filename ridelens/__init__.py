"""ridelens: Spark-native analytics for a ride-hailing company's operational tables.

The package reads the raw ride, driver, rider, review and demographic tables,
cleans them (one current version per ride, invalid rows quarantined), and
answers the company's questions on top of them: exploratory profiles of
ratings and ride volume, review text mining, feature engineering, tuned
lasso and random-forest models of rider satisfaction, and distributed model
evaluation. Every operator is a function from DataFrames to a DataFrame (or a
fitted ``pyspark.ml`` model); nothing collects row-level data to the driver.

Layout:

* ``ridelens.sources``   -- declared schemas, strict readers, CSV round trip.
* ``ridelens.functions`` -- column expressions (dayparts, ages, tokens, labels).
* ``ridelens.operators`` -- reusable DataFrame operators (dedup, joins, pivots,
  profiles, text mining, features, models, evaluation, sketches).
* ``ridelens.plans``     -- the end-to-end analyses built from the operators.
* ``ridelens.streaming`` -- Structured Streaming jobs that keep tables current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
