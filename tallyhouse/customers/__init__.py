"""Customer analytics: identity resolution, customer value, retention and churn."""
