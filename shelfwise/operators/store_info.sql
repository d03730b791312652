-- Each store with its format, city and country.
SELECT s.stores_id, s.stores_name, s.format_type_1, s.format_type_2, c.city_name_ascii,
       c.country_name, c.country_code_iso2, c.country_code_iso3
FROM stores s LEFT JOIN city c ON c.city_id = s.city_id
