"""Training and persistence of machine learning models for transaction data."""
