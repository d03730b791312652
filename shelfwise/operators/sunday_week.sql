-- Sunday-start week number of every sales date (DuckDB counts Sunday as 0).
SELECT DISTINCT sales_date, year(sales_date)::INT AS year,
       ((dayofyear(sales_date) + dayofweek(date_trunc('year', sales_date)) + 1 - 2) // 7 + 1)::INT
         AS week
FROM sales_header
