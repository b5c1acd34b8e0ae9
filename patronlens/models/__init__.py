"""The purchase model (BG/NBD) and the spend model (Gamma-Gamma) as Spark ML estimators."""
