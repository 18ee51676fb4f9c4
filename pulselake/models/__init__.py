"""Models trained on workout sessions and heart-rate readings."""
