"""Models trained on the Silver layer."""
