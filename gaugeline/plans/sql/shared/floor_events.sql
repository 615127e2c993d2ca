-- The shop-floor rows with their times in UTC and also as whole seconds since 1970.
SELECT * REPLACE (timezone('UTC', date_start) AS date_start, timezone('UTC', date_finish) AS date_finish),
    epoch(date_trunc('second', timezone('UTC', date_start)))::BIGINT AS start_second,
    epoch(date_trunc('second', timezone('UTC', date_finish)))::BIGINT AS finish_second
FROM shop_floor
