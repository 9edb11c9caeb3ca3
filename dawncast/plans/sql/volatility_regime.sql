-- uses: frame_regimes
SELECT * EXCLUDE (as_of) FROM frame_regimes
