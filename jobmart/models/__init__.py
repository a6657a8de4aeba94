"""Models for imputing missing posting fields, forecasting posting volume and clustering towns."""
