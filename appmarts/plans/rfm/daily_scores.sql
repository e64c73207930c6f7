-- Every buyer's figures, recomputed for each snapshot day, with the total unrounded.
WITH figures AS (
    SELECT
        account.*,
        max(date) AS last_order_day,
        count(*) AS cnt_orders,
        sum(total) AS total
    FROM {{daily_accounts}} AS account
    JOIN {{sold_orders}} AS sold ON sold.user_id = account.user_id AND date <= execution_date
    GROUP BY ALL
), points AS (
    SELECT
        *,
        execution_date - last_order_day AS days_diff_last_day,
        if(days_diff_last_day <= 7, 3, if(days_diff_last_day <= 21, 2, 1)) AS r,
        if(cnt_orders >= 5, 3, if(cnt_orders >= 2, 2, 1)) AS f,
        if(total IS NULL, NULL, if(total >= 125, 3, if(total >= 60, 2, 1))) AS m
    FROM figures
)
SELECT
    * REPLACE (r::TEXT AS r, f::TEXT AS f, m::TEXT AS m),
    (r + f + m)::BIGINT AS sum,
    CASE
        WHEN m IS NULL THEN 'error'
        WHEN least(r, f, m) = 3 THEN '7 group'
        ELSE if(r = 1, 2 * f - 1, 2 * f) || ' group'
    END AS type
FROM points
