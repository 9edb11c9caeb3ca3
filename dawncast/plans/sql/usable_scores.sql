-- Each member's latest score per series and day, where it is sound.
SELECT * EXCLUDE (scored_at) FROM (
    FROM member_scores QUALIFY row_number() OVER (PARTITION BY series_id, trade_date, member_no ORDER BY scored_at DESC) = 1
)
WHERE isfinite(pred_high_pct) AND isfinite(pred_low_pct) AND isfinite(pred_direction_prob)
  AND pred_direction_prob BETWEEN 0 AND 1
