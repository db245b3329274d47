SELECT coalesce(customer_segment, 'Unknown') AS segment, count(*)::BIGINT AS customer_count
FROM dim_customers
GROUP BY 1
ORDER BY customer_count DESC, segment ASC
