-- Every account on each snapshot day on which it exists.
WITH accounts AS (
    SELECT * REPLACE (timezone('Asia/Dubai', timezone('UTC', created_at))::DATE AS created_at)
    FROM shop_users
)
SELECT day::DATE AS execution_date, _id AS user_id, accounts.* EXCLUDE (_id)
FROM range(DATE '2021-10-31', DATE '2021-12-19', INTERVAL 1 DAY) AS calendar (day)
JOIN accounts ON created_at <= day
