"""DataFrame-to-DataFrame operators: decoding, keyed writes, counts, ratings, search."""
