SELECT * EXCLUDE (middle, days), middle::DOUBLE AS baseline_median, days::INT AS baseline_days
FROM (SELECT *, median(day_cost) OVER w AS middle, count(*) OVER w AS days
      FROM daily_series
      WINDOW w AS (PARTITION BY client, subscription_id, meter_category ORDER BY usage_date
                   RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE days >= 14 AND middle > 0 AND day_cost > 3 * middle
