"""Generic DataFrame operators: ranking, running sums, pivots and lags."""
