"""Models fitted on the full dataset. Tasks reduce the data to fixed-size sums, which are the solver's only input."""
