"""Statistical models trained on the half-hourly fact table."""
