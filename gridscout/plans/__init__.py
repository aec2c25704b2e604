"""Jobs: each takes (spark, data_dir) and returns the result DataFrame,
reading the input tables of that folder and composing the operators."""
