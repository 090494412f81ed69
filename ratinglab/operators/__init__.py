"""DataFrame operators: enrichment, holdouts, additive models, profiles, checks,
matrices and factor analysis."""
