"""Machine learning models trained on top-track lists and audio features."""
