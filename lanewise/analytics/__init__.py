"""Traffic analyses. Each takes DataFrames and returns a DataFrame, with no output sink required."""
