-- Per UTC fetch date, hits landing more than an hour after their fetch.
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
       count(*)::BIGINT AS late,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) // 1000000)::BIGINT AS max_delay_seconds
FROM lookup_hits
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
GROUP BY 1
