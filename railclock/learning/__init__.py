"""Statistical models of delay, fitted with Spark ML."""
