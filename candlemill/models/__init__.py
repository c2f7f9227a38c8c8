"""Statistical models fitted to bars."""
