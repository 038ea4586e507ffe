SELECT card_number, entry_id, run_id, score, scored_at
FROM score_log
WHERE card_number IS NOT NULL AND scored_at IS NOT NULL AND NOT isnan(score) AND score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY scored_at DESC, entry_id DESC) = 1
