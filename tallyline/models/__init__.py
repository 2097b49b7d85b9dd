"""Machine learning models. Feature engineering and training run in Spark."""
