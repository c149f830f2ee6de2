SELECT * EXCLUDE (num_orders) FROM ${named_buyers} ORDER BY round(total_spend, 4) DESC, customer_id LIMIT 10
