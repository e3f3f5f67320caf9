"""DataFrame operators: cleaning, history windows, outliers, binning, encoding,
scaling, profiling, sampling, metrics and decisions."""
