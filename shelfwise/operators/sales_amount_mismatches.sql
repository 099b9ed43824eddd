SELECT sale_id, recorded_at, quantity_sold, unit_price, total_amount,
  CAST(round(CAST(unit_price AS DECIMAL(20,6)) * quantity_sold, 2) AS DOUBLE) AS expected_amount,
  CAST(round(CAST(total_amount AS DECIMAL(20,6)) - round(CAST(unit_price AS DECIMAL(20,6)) * quantity_sold, 2), 2) AS DOUBLE) AS difference
FROM (SELECT DISTINCT ON (sale_id, recorded_at) * FROM store_sales)
WHERE unit_price IS NOT NULL AND quantity_sold IS NOT NULL AND total_amount IS NOT NULL
  AND abs(CAST(total_amount AS DECIMAL(20,6)) - round(CAST(unit_price AS DECIMAL(20,6)) * quantity_sold, 2)) > 0.005
