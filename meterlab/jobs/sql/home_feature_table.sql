-- The typed fleet's samples, without the differences that contain the target.
-- uses: samples
SELECT * EXCLUDE (diff_1, diff_7) FROM samples
