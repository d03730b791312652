-- Labels of every sales date for the five report grains.
WITH d AS (SELECT DISTINCT sales_date,
             ((dayofyear(sales_date) + dayofweek(date_trunc('year', sales_date)) - 1) // 7 + 1) AS wk
           FROM sales_header)
SELECT sales_date, 'd' AS grain, strftime(sales_date, '%Y-%m-%d') AS label FROM d
UNION ALL SELECT sales_date, 'w', year(sales_date) || '-W-' || lpad(wk::VARCHAR, 2, '0') FROM d
UNION ALL SELECT sales_date, 'm', year(sales_date) || '-M-' || lpad(month(sales_date)::VARCHAR, 2, '0') FROM d
UNION ALL SELECT sales_date, 'q', year(sales_date) || '-Q-' || quarter(sales_date) FROM d
UNION ALL SELECT sales_date, 'y', 'Y-' || year(sales_date) FROM d
