SELECT * EXCLUDE (num_orders) FROM ${named_buyers}
