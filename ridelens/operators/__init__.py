"""Reusable DataFrame operators.

* ``versions``    -- current version of re-delivered rows, set difference.
* ``relational``  -- dimension joins (with hot-key salting), pivots, profiles, crosstabs.
* ``moments``     -- exact, mergeable rating moments for aggregate-before-join profiles.
* ``text_mining`` -- vocabularies, term counts, keyword effects, frequent-items sketch.
* ``features``    -- feature rows, encoding pipeline, keyed splits and folds.
* ``models``      -- lasso and random-forest fitting and tuning.
* ``evaluation``  -- regression metrics, confusion metrics, distributed ROC and AUC.
"""
