"""Supervised and unsupervised models. Every model is either stored as a table or bounded in size."""
