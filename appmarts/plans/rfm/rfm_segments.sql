SELECT r, f, m, sum, type, count(*) AS users, sum(total) AS total
FROM {{daily_scores}}
WHERE execution_date = '2021-12-18'
GROUP BY ALL
