-- Every sample under its home's deployed linear model.
-- uses: home_feature_table feature_values linear_terms
WITH sums AS (
  SELECT row_id, sum(value * coefficient) AS total
  FROM feature_values JOIN linear_terms USING (home_id, feature) GROUP BY ALL
)
SELECT row_id, home_id, ts, energy AS actual, intercept + coalesce(total, 0) AS predicted,
  actual - predicted AS residual
FROM home_feature_table JOIN deployed_linear USING (home_id) LEFT JOIN sums USING (row_id)
