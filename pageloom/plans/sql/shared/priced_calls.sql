-- Each call with its cost at the latest price that had begun.
SELECT c.*,
       ((coalesce(c.input_tokens, 0) * p.input_price + coalesce(c.output_tokens, 0) * p.output_price) * 0.001)
           ::DECIMAL(38, 9) AS cost
FROM @calls c
LEFT JOIN model_prices p ON p.model_name = c.model_name AND p.valid_from <= c.requested_at
QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY p.valid_from DESC, p.price_id DESC) = 1
