"""DataFrame operators: cleaning, profiling, frames, splits, windows, fitted
statistics, features, ingest, scaling, the network and error analysis."""
