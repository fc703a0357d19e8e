-- The linear job's samples.
-- uses: samples(home_clean_energy=linear_clean_energy)
SELECT * EXCLUDE (diff_1, diff_7, past_diff_1, past_diff_7, fold) FROM samples WHERE split != 'small'
