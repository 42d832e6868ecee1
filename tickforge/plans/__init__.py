"""Jobs built from the operators: each takes DataFrames (or a data folder) and returns a DataFrame."""
