"""Table operators: DataFrame-to-DataFrame transformations parameterized by column names."""
