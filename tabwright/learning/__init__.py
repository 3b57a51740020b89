"""Binary classifiers, with cross-validation, feature selection and hyperparameter tuning.

The modules build on each other in this order:

* ``patterns`` counts labelled rows by fold and *pattern* (a row's set of active indicators) and splits
  the counts into *trials*. A trial is a single fit with its training and validation counts.
  ``points`` does the same for numeric features.
* ``learner`` defines the classifier interface. ``decision_tree``, ``forest``, ``boosting``, ``svm``
  and ``mllib`` implement it; ``neighbours`` and ``nearby`` vote over individual rows instead of counts.
* ``validation``, ``selection``, ``search``, ``compare`` and ``importance`` run and explain the fits.

``pattern_arrays``, ``tree_arrays`` and ``regions`` contain the NumPy routines that run inside tasks.
"""
