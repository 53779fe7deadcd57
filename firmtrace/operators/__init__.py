"""DataFrame operators: name resolution, hierarchy, search, audits, ranking."""
