WITH as_text AS (
    SELECT target, COLUMNS(* EXCLUDE (target, posted_date, memo))::VARCHAR FROM {{parts/payments}}
), value_counts AS (
    SELECT target, column_name, value, count(*) AS n
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (target))))
    GROUP BY ALL
), reported AS (
    SELECT target::TINYINT AS target, unnest([
        'card_number', 'transaction_timestamp', 'transaction_amount_kzt', 'mcc', 'merchant_id',
        'channel', 'country', 'tokenized', 'is_recurring', 'bank_name'
    ]) AS column_name
    FROM range(2) AS targets(target)
)
SELECT target, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM reported LEFT JOIN value_counts USING (target, column_name)
GROUP BY ALL
