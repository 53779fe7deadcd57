"""Column-level functions: decoding, keys, trimming, patterns, JSON verdicts."""
