-- Each raw purchase once; its customer id and time are null if they cannot be read.
SELECT DISTINCT * REPLACE (
    TRY_CAST(regexp_extract(trim(customer_id, ' '), '^[0-9]+$') AS BIGINT) AS customer_id,
    CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
         THEN TRY_CAST(date_time AS TIMESTAMP)
         WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
         THEN make_timestamp(epoch_us(TRY_CAST(date_time AS TIMESTAMPTZ))) END AS date_time)
FROM raw_purchases
