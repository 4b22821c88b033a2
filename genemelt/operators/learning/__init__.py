"""Machine learning models for sample expression profiles.

Sample data stays distributed in Spark. Fitting keeps only the model on the client, and its size
depends on the genes and hyperparameters, not on the number of samples.
"""
