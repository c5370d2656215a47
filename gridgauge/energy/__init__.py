"""Plant readings: ingestion, cleaning, reporting, modelling and synthetic data generation."""
