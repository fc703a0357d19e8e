-- Every sample under its home's deployed forest.
-- uses: home_feature_table feature_values tree_nodes
WITH RECURSIVE paths AS (
  SELECT row_id, home_id, tree, 0 AS place FROM home_feature_table JOIN deployed_trees USING (home_id)
  UNION ALL
  SELECT row_id, home_id, tree, if(coalesce(value, 0) <= threshold, left_place, right_place)
  FROM paths JOIN tree_nodes USING (home_id, tree, place) LEFT JOIN feature_values USING (row_id, home_id, feature)
  WHERE feature IS NOT NULL
), votes AS (
  SELECT row_id, count(*)::INT AS n_trees, avg(node_value) AS predicted
  FROM paths JOIN tree_nodes USING (home_id, tree, place) WHERE feature IS NULL GROUP BY row_id
)
SELECT row_id, home_id, ts, n_trees, energy AS actual, predicted, energy - predicted AS residual
FROM home_feature_table JOIN votes USING (row_id)
