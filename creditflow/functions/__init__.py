"""Column functions: JSON codec, number parsing, decision encodings, text
and time formatting. Each returns a Spark ``Column``; only Unicode
normalisation needs Python (an Arrow-batched pandas UDF)."""
