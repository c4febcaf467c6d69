"""Model fitting on Spark: Gram-matrix linear models, tree ensembles and imputation."""
