"""Statistical models of contributions. Predictive models are evaluated on held-out data."""
