"""Player seasons: profiling, feature selection, principal components, archetypes and segments."""
