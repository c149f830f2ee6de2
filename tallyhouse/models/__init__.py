"""Models trained on the orders. Each returns its predictions alongside holdout actuals for evaluation."""
