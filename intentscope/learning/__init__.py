"""Statistical models fitted to stored results and to the dataset."""
