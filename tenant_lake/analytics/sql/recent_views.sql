-- The views of the look-back.
SELECT * FROM report_views WHERE day BETWEEN '2024-02-12' AND '2024-03-11'
