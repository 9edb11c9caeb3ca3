-- uses: feature_rows=build_training_table
WITH moves AS (
    SELECT series_id, trade_date, vix, fxi_change_pct AS f, (spx_change_pct + ndx_change_pct) / 2 AS us,
           vix_change_pct > 0.02 AND us < -0.003 AS risk_off, if(vix > 20, 1 + (vix - 20) / 100, 1) AS fear
    FROM feature_rows
)
SELECT series_id, trade_date,
       CASE WHEN f < -0.005 THEN 0.8 * f WHEN f > 0.005 THEN 1.2 * f ELSE 0 END * fear AS gap_high_adj,
       (CASE WHEN f < -0.005 THEN 1.5 * f WHEN f > 0.005 THEN 0.5 * f ELSE 0 END + if(risk_off, 1.5 * us, 0)) * fear
           AS gap_low_adj,
       coalesce(nullif(concat_ws(
           ' | ',
           CASE WHEN abs(f) > 0.005 THEN printf('FXI %+.1f%% → gap %s', 100 * f, if(f < 0, 'down', 'up')) END,
           CASE WHEN risk_off THEN 'VIX↑ + US↓' END,
           CASE WHEN vix > 20 THEN printf('VIX %.0f', round_even(vix, 0)) END
       ), ''), 'Normal') AS gap_adjustment
FROM moves
