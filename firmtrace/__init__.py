"""firmtrace: a Spark engine for the securities branch -> head office -> parent group chain.

It validates and lands raw directory snapshots, reads the hand-kept group
map, resolves every branch to its head office by longest name prefix with
alias fallback, attaches parent groups, publishes curated tables, reports
coverage and audits, and answers keyword searches (one keyword or a whole
search log, in batch or as a stream) together with the footprint of every
group they reach.  All operators take and return Spark DataFrames.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
