"""Fitted models: TF-IDF features, sentiment classifiers and rating factorisations."""
