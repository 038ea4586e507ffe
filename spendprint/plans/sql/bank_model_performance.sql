WITH scored AS MATERIALIZED {{parts/scored_cards}},
ranked AS (SELECT bank_name AS ranking, target, margin AS score FROM scored)
SELECT bank_name, count(*) AS cards,
    count(*) FILTER (is_business AND target = 1) AS true_positives,
    count(*) FILTER (is_business AND target = 0) AS false_positives,
    count(*) FILTER (NOT is_business AND target = 1) AS false_negatives,
    count(*) FILTER (NOT is_business AND target = 0) AS true_negatives,
    auc,
    coalesce(sum(amount_sum) FILTER (is_business AND target = 0), 0)::BIGINT AS flagged_consumer_amount
FROM scored JOIN {{parts/auc_by_ranking}} ON ranking IS NOT DISTINCT FROM bank_name
GROUP BY ALL
