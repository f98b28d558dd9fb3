"""Models. Fitted models are DataFrames, which can be saved as Parquet and applied later."""
