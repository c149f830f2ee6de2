SELECT DISTINCT customer_id
FROM ${purchases}
WHERE order_date >= (SELECT cutoff_date FROM ${churn_cutoff})
