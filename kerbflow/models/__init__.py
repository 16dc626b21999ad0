"""Statistical models of ridership, trips and parking."""
