"""DataFrame-in, DataFrame-out operators over the help-desk tables."""
