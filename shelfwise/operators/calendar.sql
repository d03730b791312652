-- Every day between the first and last scanned date.
SELECT d::DATE AS Date FROM generate_series(
  (SELECT min(scanned_date) FROM scanned_gap), (SELECT max(scanned_date) FROM scanned_gap),
  INTERVAL 1 DAY) t(d)
