"""Statistical models trained on the price history and the error log."""
