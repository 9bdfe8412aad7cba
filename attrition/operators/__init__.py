"""DataFrame-to-DataFrame operators: records, the tree ensemble, training and reports."""
