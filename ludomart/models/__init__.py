"""Statistical models for analysing sales and imputing missing catalogue values."""
