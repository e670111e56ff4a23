"""MLlib workflows: boosted trees, cross-validation, ensembles, stacking, text vectors."""
