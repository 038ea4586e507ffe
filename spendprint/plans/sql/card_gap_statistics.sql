WITH ordered AS (
    SELECT card_number, time_diff_mins AS gap,
        row_number() OVER (PARTITION BY card_number ORDER BY time_diff_mins) AS position,
        count(*) OVER (PARTITION BY card_number) AS n
    FROM {{transaction_gaps}}
    WHERE time_diff_mins IS NOT NULL
)
SELECT card_number, count(*) AS gaps, count(*) FILTER (gap = 0) AS zero_gaps,
    max(gap) FILTER (position = ceil(n / 2)) AS median_gap,
    max(gap) FILTER (position = ceil(9 * n / 10)) AS p90_gap,
    max(gap) AS max_gap, avg(gap) AS mean_gap, coalesce(stddev_samp(gap), 0) AS gap_std
FROM ordered
GROUP BY card_number
