"""DataFrame-in, DataFrame-out operators: cleaning, profiling, charts, evaluation, models."""
