"""DataFrame-to-DataFrame operators: cleaning, profiling, features, segmentation, BTYD models,
evaluation, supervised models, decisioning and reports."""
