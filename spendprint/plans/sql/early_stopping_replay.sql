WITH models AS (FROM saved_models), profiles AS {{parts/archived_features}},
ranked AS (
    -- Decimal sums are exact, so cards that reach the same leaves tie in whatever order they are added.
    SELECT tree_id AS ranking, target,
        sum(leaf_value::DECIMAL(38, 18)) OVER (PARTITION BY model_id, card_number ORDER BY round_no) AS score
    FROM {{parts/leaves_reached}}
    JOIN model_trees USING (model_id, round_no)
    JOIN archived_profiles ON card_number = profile_key
), traced AS (
    SELECT model_id, round_no, auc,
        arg_min(round_no, (-auc, round_no)) OVER (PARTITION BY model_id ORDER BY round_no) AS best_round
    FROM {{parts/auc_by_ranking}} JOIN model_trees ON tree_id = ranking
    WHERE auc IS NOT NULL
), until_halt AS (
    FROM traced
    QUALIFY round_no <= coalesce(
        min(round_no) FILTER (round_no - best_round >= 50) OVER (PARTITION BY model_id), round_no
    )
)
SELECT *, round_no = max(best_round) OVER (PARTITION BY model_id) AS is_kept FROM until_halt
