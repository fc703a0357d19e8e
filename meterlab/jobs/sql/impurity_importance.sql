-- Each feature's mean share of a deployed tree's gain.
-- uses: tree_nodes
WITH splits AS (
  SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY home_id, tree), 0) AS share
  FROM tree_nodes WHERE feature IS NOT NULL
), used AS (
  SELECT home_id, feature, count(*) AS n, sum(share) AS total FROM splits GROUP BY ALL
), forests AS (
  SELECT home_id, count(DISTINCT tree) AS n_trees FROM splits WHERE share IS NOT NULL GROUP BY home_id
), shares AS (
  SELECT home_id, feature, coalesce(n, 0) AS n_splits, coalesce(total / n_trees, 0) AS importance
  FROM (SELECT DISTINCT home_id, unnest(features) AS feature FROM deployed_trees)
  LEFT JOIN used USING (home_id, feature) LEFT JOIN forests USING (home_id)
)
SELECT *, row_number() OVER (PARTITION BY home_id ORDER BY round(importance, 9) DESC, feature)::INT AS importance_rank
FROM shares
