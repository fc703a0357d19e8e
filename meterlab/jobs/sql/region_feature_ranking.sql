-- The deployed forests' importances averaged by region.
-- uses: impurity_importance
WITH located AS (
  SELECT i.*, coalesce(region, 'Unknown') AS region FROM impurity_importance i LEFT JOIN home_regions USING (home_id)
  QUALIFY sum(importance) OVER (PARTITION BY home_id) > 0
), means AS (
  SELECT region, feature, n_homes, sum(importance) / n_homes AS mean_importance,
    count(*) FILTER (importance_rank = 1) AS n_top
  FROM located JOIN (SELECT region, count(DISTINCT home_id) AS n_homes FROM located GROUP BY region) USING (region)
  GROUP BY region, feature, n_homes
)
SELECT *, row_number() OVER (PARTITION BY region ORDER BY round(mean_importance, 9) DESC, feature)::INT AS region_rank
FROM means
