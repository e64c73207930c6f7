-- The board's rows in the shards that are complete on the run date.
SELECT * FROM app_events WHERE event_date BETWEEN '2021-02-01' AND '2022-01-09'
