"""The analyses, each a function of source DataFrames.

* ``exploration`` -- drivers without rides, ratings by make, student rides, reviews, volume.
* ``profiles``    -- rating profiles by ride, driver and rider attributes; driver scorecard.
* ``quality``     -- rule checks, the clean rides store, audits, the denormalised ride table.
* ``reviews``     -- review tokens, vocabularies, term counts and keyword rating effects.
* ``sketches``    -- approximate distinct riders and distance quantiles.
* ``modeling``    -- features, splits, the tuned lasso and the tuned random forest.
"""
