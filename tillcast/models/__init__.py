"""Cross-validated propensity models.

An ensemble has dozens of models that differ only in fold, feature subset or seed, each with early stopping on its own
held-out AUC. Fitting them sequentially would scan the training data thousands of times. Instead, the data is split into
shards, and each Spark pass over the shards runs one training step for every active model. Tasks return fixed-size
partial sums, Spark aggregates them per model, and only the totals are collected to the driver.

``passes`` implements the training loop and ``progress`` checkpoints its state. The learners are in ``trees`` (with
``boosting``) and ``network``; ``search`` and ``tuning`` handle feature selection and hyperparameter tuning, and
``stages`` exposes the components as Spark ML pipeline stages.
"""
