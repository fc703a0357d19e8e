-- The grid around each home's forest setting.
WITH grid AS (
  SELECT DISTINCT home_id, trees AS n_trees, depth AS max_depth, min_split, min_leaf, max_features,
    share::DOUBLE AS max_samples
  FROM forest_settings, unnest([greatest(50, n_trees - 50), n_trees, n_trees + 50]) a(trees),
    unnest([max_depth, max_depth + 5]) b(depth), unnest([0.7, 0.8]) c(share)
)
SELECT home_id, row_number() OVER (PARTITION BY home_id ORDER BY n_trees, max_depth, max_samples)::INT AS candidate,
  * EXCLUDE (home_id)
FROM grid
