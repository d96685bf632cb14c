"""Small models trained on trip data: ride duration, daily demand and usage patterns."""
