-- uses: usable_scores
SELECT series_id, trade_date,
       (8 * a.pred_high_pct + 7 * b.pred_high_pct + 5 * c.pred_high_pct) / 20 AS blend_high_pct,
       (8 * a.pred_low_pct + 7 * b.pred_low_pct + 5 * c.pred_low_pct) / 20 AS blend_low_pct,
       (8 * a.pred_direction_prob + 7 * b.pred_direction_prob + 5 * c.pred_direction_prob) / 20 AS blend_direction_prob,
       (blend_direction_prob > 0.5)::INT AS blend_direction, (a.pred_direction_prob > 0.5)::INT AS direction_1,
       (b.pred_direction_prob > 0.5)::INT AS direction_2, (c.pred_direction_prob > 0.5)::INT AS direction_3
FROM (FROM usable_scores WHERE member_no = 1) a
JOIN (FROM usable_scores WHERE member_no = 2) b USING (series_id, trade_date)
JOIN (FROM usable_scores WHERE member_no = 3) c USING (series_id, trade_date)
