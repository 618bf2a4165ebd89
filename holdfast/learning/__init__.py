"""Gradient-boosted symmetric trees: the model store format and data-parallel training.

Spark ML's `GBTClassifier` cannot write the model store format, lacks patience-based early stopping on validation
ROC-AUC, and fits one model at a time. Here, all models in a run share each data scan. Training is exact: every
tree uses every row, and every split of every feature is a candidate at every level.

    binning    fits each segment's bins and enumerates candidate splits
    growth     builds a tree from the sums per split and leaf
    lookahead  speculates on a tree's next splits so that one scan can cover several levels
    shards     per-task training rows and their partial aggregates
    dealing    merges duplicate rows and balances shards across tasks
    scans      Spark jobs that aggregate over all shards
    workers    reduces Python worker overhead across many short tasks
    boosting   the boosting loop, with early stopping
    model      the serialization format and inference
"""
