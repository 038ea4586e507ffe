-- What flagging each score and above gives, for each `ranking` in the enclosing query's `ranked`.
SELECT *, true_positives / (true_positives + false_positives) AS precision,
    true_positives / nullif(positives, 0) AS recall,
    false_positives / nullif(negatives, 0) AS false_positive_rate,
    2 * "precision" * recall / ("precision" + recall + 1e-10) AS f1
FROM (
    SELECT DISTINCT ranking, score AS threshold,
        sum(target) OVER flagged::BIGINT AS true_positives, sum(1 - target) OVER flagged::BIGINT AS false_positives,
        sum(target) OVER whole::BIGINT AS positives, sum(1 - target) OVER whole::BIGINT AS negatives
    FROM ranked
    WINDOW whole AS (PARTITION BY ranking), flagged AS (PARTITION BY ranking ORDER BY score DESC)
)
