WITH paused AS (
    SELECT card_number, transaction_timestamp AS paid_at, transaction_amount_kzt AS amount,
        epoch_us(paid_at) - lag(epoch_us(paid_at)) OVER (PARTITION BY card_number ORDER BY paid_at) AS pause
    FROM {{parts/payments}}
    WHERE card_number IS NOT NULL AND transaction_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY card_number ORDER BY paid_at) AS burst
    FROM paused
)
SELECT card_number, min(paid_at) AS burst_start, max(paid_at) AS burst_end, count(*) AS tx_count,
    coalesce(sum(amount), 0)::BIGINT AS amount_sum
FROM numbered
GROUP BY card_number, burst
HAVING count(*) > 1
